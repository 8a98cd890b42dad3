"""A semi-Markov conditional random field for personal data in short stretches of text.

The model scores whole segments, not single tokens: a segment of tokens i to j with
type y has features of the full span (its shape, number of digits, checksums, cue
words before it), which no token sees alone. A stretch's best labelling is the
segmentation with the highest sum of segment scores. Dynamic programming finds it,
choosing borders and types together; entities have at most ``LONGEST`` tokens, so the
work is linear in the stretch.

Training maximises the likelihood of labelled stretches, with the partition sum from
forward and backward passes over the same segments. The stretches are generated by
rule from a seed (see ``training_stretches``): their number bounds the fit.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

KINDS = ("email", "ip", "card", "phone")
LONGEST = 16
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.DOTALL)
_CUES = {"email": {"mail", "email", "write", "contact"}, "ip": {"ip", "host", "server", "from"},
         "card": {"card", "visa", "credit", "pay"}, "phone": {"phone", "tel", "call", "fax", "mobile"}}

Segment = tuple[int, int, str]  # first token, token after the last, kind


def passes_luhn(digits: str) -> bool:
    """Whether the checksum of a card number holds."""
    total = 0
    for place, d in enumerate(reversed(digits)):
        value = int(d) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def _facts(span: str, words: list[str], before: str, after: str) -> list[str]:
    """What is seen of a span, the last two words before it and the characters beside it."""
    digits = re.sub(r"[^0-9]", "", span)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: "9" * min(4, len(m[0])), span))
    parts = re.findall(r"[0-9]+", span)
    cue = next((k for k, cues in _CUES.items() if any(w in cues for w in words)), "-")
    facts = {
        "shape": shape, "digits": min(20, len(digits)), "groups": (len(parts), bool(re.search(r"[^\W\d_]", span))),
        "marks": "".join(sorted(set(re.sub(r"[\w]", "", span)))), "first": span[0] if not span[0].isalnum() else "x",
        "cue": cue, "edges": (before.isalnum() or before in "+@-", after.isalnum() or after in "@-"),
        "luhn": 13 < len(digits) < 20 and passes_luhn(digits), "octets": len(parts) == 4 and all(int(p[:9]) < 256 and str(int(p[:9])) == p for p in parts),
        "address": bool(re.fullmatch(r"[\w.%+-]+\s?(@|\(at\)|\[at\])\s?[\w-]+(\.[\w-]+)+", span)), "long": len(span) > 7,
    }
    return [f"{name}={value}" for name, value in facts.items()]


class Stretch:
    """Tokens of a text and the features of all segments that could be entities."""

    def __init__(self, text: str, before: str = "", after: str = ""):
        self.text, self.before, self.after = text, before[-1:], after[:1]
        tokens = list(_TOKEN.finditer(text))
        self.starts, self.ends = [t.start() for t in tokens], [t.end() for t in tokens]
        self.length = len(tokens)
        self.words: list[list[str]] = []  # the last two before each token
        last = re.findall(r"[a-z]+", before.lower())[-2:]
        for token in tokens:
            self.words.append(last)
            if token[0].isalpha():
                last = [*last, *re.findall(r"[a-z]+", token[0].lower())][-2:]

    def ending(self, j: int) -> Iterator[tuple[int, str, list[str]]]:
        """First token, kind and features of the segments before token ``j``. They are made
        when asked for, so a long stretch never holds them all."""
        text, end = self.text, self.ends[j - 1]
        if not text[self.starts[j - 1]].isalnum():
            return
        for i in range(max(0, j - LONGEST), j):
            start = self.starts[i]
            if end - start >= 6 and (text[start].isalnum() or text[start] in "+(") and re.search("[0-9@]", span := text[start:end]):
                facts = _facts(span, self.words[i], text[start - 1] if start else self.before, text[end:end + 1] or self.after)
                for kind in KINDS:
                    yield i, kind, [f"{kind}|{fact}" for fact in facts]

    @cached_property
    def segments(self) -> list[list[tuple[int, str, list[str]]]]:
        return [[], *(list(self.ending(j)) for j in range(1, self.length + 1))]


def _score(weights: dict[str, float], features: list[str]) -> float:
    return sum(weights.get(f, 0.0) for f in features)


def best_segments(stretch: Stretch, weights: dict[str, float]) -> list[Segment]:
    """The entities of the best segmentation; all other tokens score 0."""
    best = [0.0] * (stretch.length + 1)
    back: list[tuple[int, str] | None] = [None] * (stretch.length + 1)
    for j in range(1, stretch.length + 1):
        best[j] = best[j - 1]
        for i, kind, features in stretch.ending(j):
            score = best[i] + _score(weights, features)
            if score > best[j]:
                best[j], back[j] = score, (i, kind)
    out, j = [], stretch.length
    while j:
        if back[j]:
            i, kind = back[j]
            out.append((i, j, kind))
            j = i
        else:
            j -= 1
    return out[::-1]


def _log_add(a: float, b: float) -> float:
    high, low = max(a, b), min(a, b)
    return high if low == -math.inf else high + math.log1p(math.exp(low - high))


def _learn(stretch: Stretch, gold: set[Segment], weights: dict[str, float], squares: dict[str, float], rate: float) -> None:
    """One step up the gradient: features seen less features expected."""
    n = stretch.length
    scores = [[_score(weights, f) for _, _, f in stretch.segments[j]] for j in range(n + 1)]
    forward, backward = [-math.inf] * (n + 1), [-math.inf] * (n + 1)
    forward[0] = backward[n] = 0.0
    for j in range(1, n + 1):
        forward[j] = forward[j - 1]
        for (i, _, _), s in zip(stretch.segments[j], scores[j]):
            forward[j] = _log_add(forward[j], forward[i] + s)
    for j in range(n, 0, -1):
        backward[j - 1] = _log_add(backward[j - 1], backward[j])
        for (i, _, _), s in zip(stretch.segments[j], scores[j]):
            backward[i] = _log_add(backward[i], backward[j] + s)
    for j in range(1, n + 1):
        for (i, kind, features), s in zip(stretch.segments[j], scores[j]):
            step = ((i, j, kind) in gold) - math.exp(forward[i] + s + backward[j] - forward[n])
            if abs(step) > 1e-4:
                for f in features:
                    squares[f] = squares.get(f, 0.0) + step * step
                    weights[f] = weights.get(f, 0.0) * 0.9999 + rate * step / math.sqrt(1.0 + squares[f])


def training_stretches(count: int, seed: int = 3) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """Invented stretches with their entities as (start, end, kind) in characters."""
    pick = random.Random(seed)
    digits = lambda n: "".join(pick.choice("0123456789") for _ in range(n))
    word = lambda: "".join(pick.choice("abdefghilmnoprstu") for _ in range(pick.randint(2, 9)))

    def card() -> str:
        body = pick.choice("3456") + digits(14)
        number = body + next(c for c in "0123456789" if passes_luhn(body + c))
        return pick.choice(["", " ", "-"]).join(number[k:k + 4] for k in range(0, 16, 4))

    def phone() -> str:
        a, b, c = digits(3), digits(3), digits(4)
        return pick.choice([f"+{pick.randint(1, 99)} ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"+{pick.randint(1, 99)} {a} {b} {c}", f"({a}) {b} {c}"])

    entities = {
        "email": lambda: f"{word()}.{digits(2)}{pick.choice(['@', '@', ' (at) ', ' [at] '])}{word()}.{pick.choice(['com', 'org', 'net'])}",
        "ip": lambda: ".".join(str(pick.randint(1, 255)) for _ in range(4)), "card": card, "phone": phone}
    others = [
        lambda: f"{pick.randint(1900, 2030)}-{pick.randint(10, 12)}-{pick.randint(10, 28)}", lambda: f"{pick.randint(10, 28)}.{pick.randint(10, 12)}.{pick.randint(1900, 2030)}",
        lambda: f"{pick.randint(1, 23)}:{digits(2)}", lambda: f"{pick.randint(1, 9)},{digits(3)}.{digits(2)}", lambda: f"{pick.randint(1, 20)}.{pick.randint(0, 20)}.{pick.randint(0, 9)}",
        lambda: f"978-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}", lambda: digits(pick.randint(1, 12)), lambda: f"{pick.randint(1900, 2030)}-{pick.randint(1900, 2030)}",
        lambda: f"@{word()}", lambda: f"{word()}{digits(2)}", lambda: f"{digits(1)}-{digits(2)}", lambda: f"{digits(22)}",
        lambda: f"{pick.randint(256, 999)}.{pick.randint(1, 999)}.{pick.randint(256, 999)}.{digits(1)}"]
    out = []
    for _ in range(count):
        text, spans = word() + " ", []
        for _ in range(pick.randint(1, 2)):
            if pick.random() < 0.5:
                kind = pick.choice(KINDS)
                if pick.random() < 0.3:
                    text += pick.choice(sorted(_CUES[kind])) + pick.choice([" ", ": "])
                entity = entities[kind]()
                spans.append((len(text), len(text) + len(entity), kind))
                text += entity
            else:
                text += pick.choice(others)()
            text += pick.choice([" ", ", ", ". "]) + word() + " "
        out.append((text, spans))
    return out


@lru_cache(maxsize=4)
def trained_weights(count: int = 400, passes: int = 4, seed: int = 3) -> dict[str, float]:
    """Weights fitted to ``count`` stretches; the same arguments give the same weights."""
    weights: dict[str, float] = {}
    squares: dict[str, float] = {}
    examples = []
    for text, spans in training_stretches(count, seed):
        stretch = Stretch(text)
        examples.append((stretch, {(stretch.starts.index(a), stretch.ends.index(b) + 1, kind) for a, b, kind in spans}))
    for _ in range(passes):
        for stretch, gold in examples:
            _learn(stretch, gold, weights, squares, 1.0)
    return {f: round(w, 4) for f, w in weights.items() if abs(w) > 1e-3}

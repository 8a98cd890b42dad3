"""Finding and masking personal data: e-mail and IP addresses, card and phone numbers.

Four patterns with checks find the regular forms. What they leave, such as numbers
without a country code or addresses written with "(at)", goes to a semi-Markov
conditional random field (``span_model``). It reads only stretches that hold a digit
or an at sign outside the patterns' spans, and its spans are added, never traded, for
theirs.

Each text is scanned whole and by itself, in the task that read it. Odd rows: null
and empty texts have no spans; repeated rows get equal spans; an empty table gives an
empty result; other columns pass through, and those named like a result are replaced.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tremorspark.llm.span_model import KINDS, Stretch, best_segments, passes_luhn, trained_weights

Span = tuple[int, int, str]  # start, end (exclusive), kind

# A run of characters that could begin an address, and the rest of the address if it follows. Each run is tried once, however long.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A chunk with a digit or an at sign, or a written-out one between two words.
_SIGNED = r"(?:\S+ ?[(\[]at[)\]] ?\S+|[^\s0-9@]*+[0-9@]\S*+)"
#: Neighbouring chunks of that sort, however many. Others are matched without the group, so each is tried once.
STRETCH = re.compile(rf"({_SIGNED}(?: {_SIGNED})*+)|\S++")
_HAS_DIGIT = re.compile(r"[0-9]")
_HAS_SIGN = re.compile(r"[0-9@]|[(\[]at[)\]]")


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_byte(number: str) -> bool:
    digits = number.lstrip("0")
    return len(digits) <= 3 and int(digits or "0") <= 255


def pattern_spans(text: str) -> list[Span]:
    """Matches of the four patterns that pass their checks, per kind leftmost first."""
    out: list[Span] = []
    if "@" in text:
        out += [(m.start(), m.end(), "email") for m in EMAIL.finditer(text) if m[1]]
    if _HAS_DIGIT.search(text):
        out += [(m.start(), m.end(), "ip") for m in IP.finditer(text) if m[1] and all(map(_is_byte, m[0].split(".")))]
        out += [(m.start(), m.end(), "card") for m in CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
        out += [(m.start(), m.end(), "phone") for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def model_spans(text: str, taken: list[Span], weights: dict[str, float]) -> list[Span]:
    """Further spans outside ``taken``."""
    if not _HAS_SIGN.search(text):
        return []
    out, at = [], 0
    for start, end, _ in [*sorted(taken), (len(text), len(text), "")]:
        for found in STRETCH.finditer(text, at, max(at, start)):
            if not found[1]:
                continue
            stretch = Stretch(found[0], text[max(0, found.start() - 24):found.start()], text[found.end():found.end() + 2])
            out += [(found.start() + stretch.starts[i], found.start() + stretch.ends[j - 1], kind)
                    for i, j, kind in best_segments(stretch, weights)]
        at = max(at, end)
    return out


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind; of overlapping spans the first names the gap."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, text: str = "text", mask: bool = False) -> DataFrame:
    """``docs`` with ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` (pattern spans),
    ``base_sha256`` (over them), ``spans`` (all) and ``n_added`` (the model's). With
    ``mask``, the text's spans are replaced as well."""
    weights = trained_weights()
    counts = [f"n_{kind}" for kind in KINDS]
    new = {**{c: "long" for c in counts}, "base_sha256": "string", "spans": "string", "n_added": "long"}
    own = [c for c in docs.columns if c not in new]
    place = own.index(text)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures: dict[str, list] = {c: [] for c in new}
            texts = []
            for value in batch.column(place):
                value = value.as_py()
                base = pattern_spans(value or "")
                added = model_spans(value or "", base, weights)
                spans = sorted(base + added, key=lambda s: (s[0], KINDS.index(s[2])))
                for kind in KINDS:
                    figures[f"n_{kind}"].append(sum(s[2] == kind for s in base))
                figures["base_sha256"].append(hashlib.sha256(joined(base).encode()).hexdigest())
                figures["spans"].append(joined(spans))
                figures["n_added"].append(len(added))
                if mask:
                    texts.append(masked(value, spans) if spans else value)
            columns = batch.columns
            if mask:
                columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(
                [*columns, *(pa.array(v, pa.int64() if new[c] == "long" else pa.string()) for c, v in figures.items())], names=[*own, *new])

    fields = docs.select(*[F.col(f"`{c}`") for c in own])
    return fields.mapInArrow(find, StructType([*fields.schema.fields, *(
        StructField(name, LongType() if kind == "long" else StringType()) for name, kind in new.items())]))

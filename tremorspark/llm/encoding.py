"""Encoding texts with a tokenizer file, word by word, with memory of earlier words.

A byte-level tokenizer cuts a text into pieces before it merges anything, and it
always cuts where a blank follows a character that is not one. Encoding the parts
between such cuts one by one therefore gives the ids of the whole text. Words
repeat, so most parts are looked up rather than encoded again. New ones are encoded
many at a time, as one text of words with a space before each: every token that
begins with a space begins a word, which tells where to cut. A word that is new only by
the mark behind it takes the tokens of the word without it. Texts with several
blanks in a row, where the cut depends on the neighbours, and texts that hold one of
the tokenizer's special tokens are encoded whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: Words remembered per Python worker before the memory is emptied.
REMEMBERED = 1_000_000
#: New words that are encoded as one text.
JOINED = 100
#: A tokenizer always cuts between one of these letters and one of these marks at the end of a word.
_LETTERS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZàâäçèéêëíîïñóôöùúûüßÄÉÖÜ")
_MARKS = frozenset(".,;:!?")
_BLANK_BEFORE_SPACE = re.compile(r"\s ")


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, to be sent to the tasks that encode."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class _Words(dict):
    """Numbers of words. A new word gets the next number and is noted in ``new``."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class _Memory:
    """One value per token for every word seen, all in one array."""

    def __init__(self):
        self.words = _Words()
        self.values = np.zeros(0, np.uint32)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)  # where each word's values are, by its number

    def make_room(self) -> None:
        more = np.zeros(len(self.words) - len(self.first), np.int64)
        self.first, self.count = np.concatenate([self.first, more]), np.concatenate([self.count, more])

    def add(self, numbers: np.ndarray, values: np.ndarray, counts: np.ndarray) -> None:
        """Keep ``values``, the tokens of words ``numbers`` in a row."""
        self.first[numbers] = len(self.values) + np.cumsum(counts) - counts
        self.count[numbers] = counts
        self.values = np.concatenate([self.values, values])

    def look_up(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of all given words in a row, and how many each has."""
        counts = self.count[numbers]
        return self.values[np.repeat(self.first[numbers] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())], counts


class Encoder:
    """Ids and token ends of texts. ``definition`` is the text of a tokenizer file."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        self._tokenizer = Tokenizer.from_str(definition)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values() if t.content]
        self._begins_word = np.zeros(max(self._tokenizer.get_vocab().values(), default=0) + 1, bool)
        self._begins_word[[i for token, i in self._tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True
        self._marks = {mark: self._tokenizer.encode(mark, add_special_tokens=False).ids[0] for mark in _MARKS}
        self._ids, self._ends = _Memory(), _Memory()

    def _encode(self, texts: list[str], ends: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a row, the character after each token if ``ends`` is set (else the ids), and how many tokens each text has."""
        encode = self._tokenizer.encode_batch if ends else self._tokenizer.encode_batch_fast
        found = encode(texts, add_special_tokens=False)
        ids = [e.ids for e in found]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum()))
        values = np.fromiter((end for e in found for _, end in e.offsets), np.uint32, len(flat)) if ends else flat
        return flat, values, counts

    def _learn(self, memory: _Memory, ends: bool) -> None:
        """Encode the new words. A text's first word has a space before it in the memory, but none in the text."""
        new, number = memory.words.new, len(memory.first)
        plain, alone, marked, stems = [], [], [], []
        for i, word in enumerate(new):  # grows by stems that are new themselves
            last = word[-1:]
            if last in _MARKS and word[-2:-1] in _LETTERS:
                marked.append(i)
                stems.append(memory.words[word[:-1]])
            elif word[:1] == " " or not last or last.isspace():
                alone.append(i)
            else:
                plain.append(i)
        memory.words.new = []
        memory.make_room()
        groups = [plain[at:at + JOINED] for at in range(0, len(plain), JOINED)]
        ids, values, sizes = self._encode(["".join([" " + new[i] for i in group]) for group in groups], ends)
        begins = np.cumsum(sizes) - sizes
        cuts = np.flatnonzero(self._begins_word[ids])
        if len(cuts) == len(plain):
            if ends:  # from the word's own beginning
                before = np.where(np.isin(cuts, begins), 0, values[cuts - 1])
                values = values - np.repeat(before, np.diff(cuts, append=len(ids))).astype(np.uint32)
            memory.add(np.array(plain, np.int64) + number, values, np.diff(cuts, append=len(ids)))
        else:  # a tokenizer that joins words otherwise
            alone += plain
        _, values, sizes = self._encode([new[i][1:] if new[i][:1] == " " else " " + new[i] for i in alone], ends)
        memory.add(np.array(alone, np.int64) + number, values, sizes)
        # A word with a mark behind it has its stem's tokens and one for the mark.
        values, sizes = memory.look_up(np.array(stems, np.int64))
        if ends:  # the length, with the space that other words have and first ones have not
            marks = [len(new[i]) + (-1 if new[i][0] == " " else 1) for i in marked]
        else:
            marks = [self._marks[new[i][-1]] for i in marked]
        memory.add(np.array(marked, np.int64) + number, np.insert(values, np.cumsum(sizes), np.array(marks, np.uint32)), sizes + 1)

    def _values(self, texts: list[str], memory: _Memory, ends: bool) -> list[np.ndarray]:
        if len(memory.words) > REMEMBERED:
            memory.__init__()
        whole = [i for i, t in enumerate(texts) if _BLANK_BEFORE_SPACE.search(t) or any(s in t for s in self._special)]
        known = sorted(set(range(len(texts))) - set(whole))
        out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
        if known:
            parts = [(" " + texts[i]).split(" ")[1:] for i in known]
            for words in parts:
                words[0] = " " + words[0]
            sizes = np.fromiter(map(len, parts), np.int64, len(parts))
            flat = list(chain.from_iterable(parts))
            numbers = np.fromiter(map(memory.words.__getitem__, flat), np.int64, len(flat))
            if memory.words.new:
                self._learn(memory, ends)
            values, counts = memory.look_up(numbers)
            if ends:  # every word begins after the ones before it and their spaces
                lengths = np.fromiter(map(len, flat), np.int64, len(flat)) + 1
                firsts = np.cumsum(sizes) - sizes
                lengths[firsts] -= 2  # neither the memory's space nor one in the text
                begins = np.cumsum(lengths) - lengths
                begins -= np.repeat(begins[firsts], sizes)
                values = values + np.repeat(begins, counts)
            bounds = np.concatenate([[0], np.cumsum(counts)])[np.cumsum(sizes)].tolist()
            for i, a, b in zip(known, [0, *bounds], bounds):
                out[i] = values[a:b]
        if whole:
            _, values, sizes = self._encode([texts[i] for i in whole], ends)
            for i, own in zip(whole, np.split(values, np.cumsum(sizes)[:-1])):
                out[i] = own
        return out

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the tokenizer gives them without adding any."""
        return self._values(texts, self._ids, False)

    def token_ends(self, texts: list[str]) -> list[np.ndarray]:
        """For each token of each text, the character after its last one."""
        return [ends.astype(np.int64) for ends in self._values(texts, self._ends, True)]


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per Python worker and tokenizer, so its memory serves all its tasks."""
    return Encoder(definition)


def slices_by_length(texts: list[str], most: int = 4_000_000):
    """Consecutive ranges of ``texts`` of about ``most`` characters, so memory stays bounded."""
    begin = size = 0
    for at, length in enumerate(map(len, texts)):
        if size and size + length > most:
            yield begin, at
            begin, size = at, 0
        size += length
    if begin < len(texts):
        yield begin, len(texts)

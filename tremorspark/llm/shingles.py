"""Distinct word shingles of many texts at once, as sorted 64-bit hashes.

Texts are lower-cased for A to Z only; words are runs of characters other than the
six ASCII blanks. Both rules look at ASCII bytes alone, so whole Arrow columns are
hashed as UTF-8 bytes without making a Python string for any word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from tremorspark.llm.words import BLANKS

_RANDOM = np.random.default_rng(20)
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[[ord(c) for c in BLANKS]] = True
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
#: Texts are hashed in blocks of about this many bytes; only a longer text makes a longer block.
BLOCK_BYTES = 2_000_000


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def row(base: int) -> np.ndarray:
        out = np.full(length, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return row(_BASE), row(pow(_BASE, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(29))


def _word_hashes(data: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in ``data`` and the number of words up to each text's end."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(text_ends), np.int64)
    powers, inverse = _powers(1 << max(21, int(len(data) - 1).bit_length()))
    blank = _IS_BLANK[data]
    after_break = np.empty(len(data) + 1, bool)
    after_break[0] = after_break[-1] = True
    after_break[1:-1] = blank[:-1]
    before_break = np.append(blank[1:], True)
    after_break[text_ends] = True
    before_break[text_ends[text_ends > 0] - 1] = True
    starts = np.flatnonzero(~blank & after_break[:-1])
    last = np.flatnonzero(~blank & before_break)
    terms = _BYTE_CODES[data] * powers[:len(data)]
    sums = np.cumsum(terms, dtype=np.uint64)
    return mixed((sums[last] - sums[starts] + terms[starts]) * inverse[starts]), np.searchsorted(starts, text_ends)


def _sets_of_block(data: np.ndarray, text_ends: np.ndarray, width: int) -> list[np.ndarray]:
    words, upto = _word_hashes(data, text_ends)
    factor = np.uint64(_BASE)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for j in range(width):
        runs = runs * factor + words[j:j + len(runs)]
    runs = mixed(runs)
    out, begin = [], 0
    for end in upto.tolist():
        if end - begin >= width:
            out.append(np.unique(runs[begin:end - width + 1]))
        elif end > begin:  # fewer words: all of them are the one shingle
            short = np.uint64(end - begin)
            for w in words[begin:end]:
                short = np.multiply(short, factor) + w
            out.append(mixed(np.array([short])))
        else:
            out.append(np.zeros(0, np.uint64))
        begin = end
    return out


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; empty for null and wordless texts."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    out: list[np.ndarray] = []
    begin = 0
    with np.errstate(over="ignore"):
        while begin < len(texts):
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + BLOCK_BYTES, side="right")) - 1)
            end = min(end, len(texts))
            out += _sets_of_block(data[offsets[begin]:offsets[end]], offsets[begin + 1:end + 1] - offsets[begin], width)
            begin = end
    return out

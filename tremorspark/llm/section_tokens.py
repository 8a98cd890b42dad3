"""Token counts per section, from one encoding of the whole document.

Encoding each section alone gives other counts than the document has, because
tokens span section borders. Here a document is encoded once, every token keeps
the characters it came from, and an interval join of token spans with section
spans gives each token to one section.

A token that crosses a border goes to the section that holds most of its
characters, the earlier one if two hold as many. Tokens outside all sections, such
as line breaks between them, are counted under a null section, so a document's
counts always add up to its tokens.

Odd rows: a null or empty text has no tokens and no rows; a null section list is
empty; null sections are skipped, and a section that begins inside an earlier one
begins at that one's end; repeated rows are counted each on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorspark.llm.encoding import encoder, read_tokenizer, slices_by_length


def line_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where the non-empty lines of ``text`` start and end."""
    lengths = np.fromiter(map(len, text.split("\n")), np.int64)
    ends = np.cumsum(lengths + 1) - 1
    return (ends - lengths)[lengths > 0], ends[lengths > 0]


def list_spans(sections: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of a list of sections, made disjoint: a section begins at the end of those before it."""
    spans = [s for s in sections or [] if s and s["start"] is not None and s["end"] is not None]
    starts = np.array([s["start"] for s in spans], np.int64)
    if not spans:
        return starts, starts
    ends = np.maximum.accumulate(np.array([s["end"] for s in spans], np.int64))
    return np.maximum(starts, np.concatenate([[0], ends[:-1]])), ends


def owners(token_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each token the index of its section, -1 for none.

    Tokens follow one another; sections are disjoint and ascending. A token's
    candidates are the sections between the one that holds its first character and
    the one that holds its last.
    """
    if not len(starts):
        return np.full(len(token_ends), -1)
    token_starts = np.concatenate([[0], np.maximum.accumulate(token_ends)[:-1]]) if len(token_ends) else token_ends
    token_starts = np.minimum(token_starts, token_ends - 1)  # bytes of one character share its span
    first = np.searchsorted(ends, token_starts, side="right")
    last = np.searchsorted(starts, token_ends, side="left") - 1
    owner = np.where(first <= last, first, -1)
    for t in np.flatnonzero(last > first):  # only tokens that touch several sections
        own = np.arange(first[t], last[t] + 1)
        shared = np.minimum(ends[own], token_ends[t]) - np.maximum(starts[own], token_starts[t])
        owner[t] = own[np.argmax(shared)]
    return owner


def count_section_tokens(docs: DataFrame, tokenizer_file: str, sections: Column | None = None, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``key``, ``section`` (its place in the list, null for none), ``start``, ``end``
    and ``n_tokens`` for each section of each document.

    ``sections`` is an array of structs with the character positions ``start`` and
    ``end`` (exclusive) in ascending order. Without it, the non-empty lines are the sections.
    """
    definition = read_tokenizer(tokenizer_file)
    key_type = docs.select(F.col(f"`{key}`").alias("key")).schema[0].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for begin, stop in slices_by_length(texts):
                rows, places, first, after, counts = [], [], [], [], []
                for i, token_ends in enumerate(encode.token_ends(texts[begin:stop]), begin):
                    starts, ends = line_spans(texts[i]) if sections is None else list_spans(batch.column(2)[i].as_py())
                    found = np.bincount(owners(token_ends, starts, ends) + 1, minlength=len(starts) + 1)
                    shown = np.arange(0 if found[0] else 1, len(starts) + 1)
                    rows.append(np.full(len(shown), i))
                    places.append(shown - 1)
                    first.append(np.concatenate([[-1], starts])[shown])
                    after.append(np.concatenate([[-1], ends])[shown])
                    counts.append(found[shown])
                places = np.concatenate(places)
                own = [pa.array(values, pa.int32(), mask=places < 0) for values in (places, np.concatenate(first), np.concatenate(after))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(rows))), *own, pa.array(np.concatenate(counts), pa.int64())],
                    names=["key", "section", "start", "end", "n_tokens"])

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), *([] if sections is None else [sections.alias("sections")]))
    counted = rows.mapInArrow(count, f"key {key_type}, section int, start int, end int, n_tokens long")
    return counted.withColumnRenamed("key", key)

"""The audit of filter orders against running every order, on small made-up rows with odd cases."""

import itertools
import re
from collections import defaultdict

import pytest

from tremorspark.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i}" for i in range(220))
TEXTS = [LONG, LONG, LONG, LONG + " #", "A " * 250, "short", "short", None, "", "SHORT & TIRED", " ".join(["same"] * 300), LONG.upper(), LONG + "\x0bx", "x y"]


def _rows():
    rows = [(i, text, ("en", "de", None, "")[i % 4], 7) for i, text in enumerate(TEXTS * 2)]
    return rows + [(None, LONG, "en", 7), (None, "only without key", "de", 7), (None, "only without key", "de", 7), (3, TEXTS[3], None, 7)]


def _failures(rows):
    first = {}
    for key, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", (True, 0)), (key is None, key or 0))
    for key, text, part, _ in rows:
        text, words = text or "", WORD.findall(text or "")
        yield key, part or "", {name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": (key is None, key or 0) > first[text]}.items() if fails}


def test_every_order_is_replayed(spark):
    rows, labels = _rows(), [(0, 1, 0), (1, 1, 1), (3, 0, 1), (3, 1, None), (5, None, 1), (99, 1, 1), (None, 1, 1)]
    good, toxic = {k for k, q, _ in labels if q and k is not None}, {k for k, _, t in labels if t and k is not None}
    judged = list(_failures(rows))
    expected, shapley = {}, defaultdict(int)
    for part in {p for _, p, _ in judged}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [(k, f) for k, p, f in judged if p == part]
            for step, name in enumerate(order, 1):
                gone = [(k, f) for k, f in left if name in f]
                failing = [f for _, p, f in judged if p == part and name in f]
                left = [r for r in left if name not in r[1]]
                shapley[part, name] += len(gone)
                expected[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(f == {name} for f in failing),
                                               sum(k in good for k, _ in gone), sum(k in toxic for k, _ in gone)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, mask int").repartition(3)
    sets = filter_audit.failed_sets(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = filter_audit.audit_orders(sets, "ABCDE").collect()
    assert len(found) == len(expected) == 3 * 600
    for row in found:
        part, order, step, *figures, total, name = row
        assert figures == expected[part, order, step], row
        assert (total, name) == (shapley[part, name], order[step - 1])


def test_an_empty_table_has_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.failed_sets(docs, labels), "ABCDE").count() == 0


@pytest.mark.parametrize("filters", [1, 2, 3, 4])
def test_intervals_cover_each_order_once(filters):
    covered = defaultdict(list)
    for failed, step, begin, after in filter_audit.removal_intervals(filters):
        for rank in range(begin, after):
            covered[failed, rank].append(step)
    orders = list(itertools.permutations(range(filters)))
    assert covered == {(failed, rank): [next(s for s, f in enumerate(order, 1) if failed >> f & 1)]
                       for failed in range(1, 1 << filters) for rank, order in enumerate(orders)}

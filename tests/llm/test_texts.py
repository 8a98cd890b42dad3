"""Operators on texts against plain versions of the same rules, on small rows with odd cases.

All texts, addresses and numbers here are made up for the tests.
"""

import hashlib
import itertools
import os
import random
import re
import time
import uuid
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tremorspark.llm import (lexicon_fingerprints, near_duplicates, personal_data, quality_rules, section_tokens, sequence_packing,
                             source_mixing, span_model, token_archive, url_lists, web_archives)
from tremorspark.llm.encoding import encoder, read_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, kept string"


def _folder(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"


def _texts():
    pick = random.Random(5)
    vocabulary = ["".join(pick.choice("abcdeéß") for _ in range(pick.randint(1, 7))) for _ in range(300)] + ["the", "of", "and"]
    prose = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    base = prose(120)
    out = [None, "", " \n\t ", "one", "One", "a b c d", "A b c d", "\x0bx\x0cy  z", base, base, base.upper() + " end", "line\nline\n\nline\n" * 9]
    for _ in range(25):  # copies with a few words changed: some link, some do not
        words = base.split(" ")
        for _ in range(pick.randint(1, 6)):
            words[pick.randrange(len(words))] = pick.choice(vocabulary)
        out.append(" ".join(words))
    return out + [prose(pick.randint(1, 400)) for _ in range(25)] + [prose(30_000)]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("a", "a", "b", None)[i % 4], "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_quality_figures(docs, none):
    for row in quality_rules.apply_rules(docs).collect():
        text = row["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert quality_rules.apply_rules(none).count() == 0
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def _shingles(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(zip(*(words[k:] for k in range(5)))) if len(words) > 4 else frozenset([tuple(words)] if words else [])


def test_near_duplicate_components(docs, none):
    sets = [_shingles(t) for t in TEXTS]
    component = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            one, two = sorted((component[a], component[b]))
            component = [one if c == two else c for c in component]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_components(docs).collect()}
    assert found == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    assert len(set(component)) < len(component) - 5
    assert near_duplicates.keep_one_of_each(docs).count() == len(set(component))
    assert near_duplicates.near_duplicate_components(none).count() == 0


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = near_duplicates.near_duplicate_components(docs).collect()
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    assert sorted(near_duplicates.near_duplicate_components(docs).collect()) == sorted(whole)


def test_token_archive_gives_the_ids_back(spark, docs, none, tokenizer):
    folder, plain = _folder(spark), Tokenizer.from_file(tokenizer)
    token_archive.write_archive(docs, folder, tokenizer, file_ids=5_000)
    found = {r["key"]: r for r in token_archive.read_archive(spark, folder).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    folder = _folder(spark)
    token_archive.write_archive(none, folder, tokenizer)
    assert token_archive.read_archive(spark, folder).count() == 0


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5], [1, 2, 2, 900, 10**12], list(range(0, 60_000, 7))])
def test_elias_fano(values):
    coded = token_archive.EliasFano.encode(np.array(values, np.uint64))
    assert coded.values().tolist() == values
    assert [coded.select(i) for i in range(0, len(values), 97)] == values[::97]


def test_encoding_by_pieces_equals_encoding_whole_texts(tokenizer):
    plain, draw = Tokenizer.from_file(tokenizer), random.Random(3)
    # Made-up texts of letters, marks and blanks next to which a tokenizer may or may not cut.
    texts = ["", "It's.\nOf", "a.\n\nB", *("".join(draw.choices("ab'Z.é,\n 1ß×²\u0301\r日_\x1c\x85", k=draw.randrange(25))) for _ in range(3000))]
    for text, ids in zip(texts, encoder(read_tokenizer(tokenizer)).ids(texts), strict=True):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_section_tokens_add_up(docs, none, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    sums = Counter()
    for row in section_tokens.count_section_tokens(docs, tokenizer).collect():
        sums[row["doc_id"]] += row["n_tokens"]
    assert sums == Counter({i: n for i, t in enumerate(TEXTS) if (n := len(plain.encode(t or "", add_special_tokens=False).ids))})
    assert section_tokens.count_section_tokens(none, tokenizer).count() == 0


def test_a_crossing_token_goes_to_the_section_with_most_of_it():
    ends = np.array([3, 8, 10])
    assert section_tokens.owners(ends, np.array([0, 4]), np.array([4, 9])).tolist() == [0, 1, 1]
    assert section_tokens.owners(ends, np.array([0]), np.array([2])).tolist() == [0, -1, -1]


def test_mix_meets_targets_and_is_repeatable(spark, none):
    rows = [(i, "w " * (1 + i % 7), ("a", "b", "c", "d", None)[min(4, i % 12)], "x", "y") for i in range(6_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = source_mixing.mix(docs).collect()
    assert sorted(mixed) == sorted(source_mixing.mix(docs.repartition(5)).collect())
    taken, target = Counter(), {}
    for r in mixed:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 7 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(1 + i % 7 for i in range(6_000)))
    assert source_mixing.mix(none).count() == 0


def test_targets_share_the_excess_until_none_is_above(spark):
    sizes = {"a": 1, "b": 50, "c": 3, "d": 10, None: 36}
    weight = {s: k % 3 + 1 for k, s in enumerate(["a", "b", "c", "d", None])}
    target, left, open_ = {}, 100.0, set(sizes)
    while over := {s for s in open_ if left * weight[s] / sum(weight[o] for o in open_) > 3 * sizes[s]}:
        target |= {s: 3.0 * sizes[s] for s in over}
        left, open_ = 100.0 - sum(target.values()), open_ - over
    target |= {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
    found = source_mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    assert {r["source"]: r["target"] for r in found.collect()} == pytest.approx(target)


def test_personal_data(docs, spark, none):
    text = "é bo.42@mail.example.com, 1.2.3.4 and 999.1.1.1; +1 (988) 555-2485; 4111 1111 1111 1111"
    rows = spark.createDataFrame([(1, text, "a", "b", "c"), (2, None, "a", "b", "c")], SCHEMA)
    found, empty = personal_data.find_personal_data(rows).orderBy("doc_id").collect()
    assert (found["n_email"], found["n_ip"], found["n_card"], found["n_phone"]) == (1, 1, 1, 1)
    assert found["spans"].startswith("email:2:24,ip:26:33,")
    assert empty["spans"] == "" and empty["base_sha256"] == hashlib.sha256(b"").hexdigest()
    masked = personal_data.find_personal_data(rows, mask=True).orderBy("doc_id").first()["text"]
    assert masked.startswith("é [EMAIL], [IP] and") and "555" not in masked
    assert all(r["spans"] == "" for r in personal_data.find_personal_data(docs).collect())
    assert personal_data.find_personal_data(none).count() == 0


@pytest.mark.parametrize("between", [" ", ", ", ","])
def test_long_lists_of_numbers_are_read_whole(between):
    # Made-up phone numbers.
    numbers = [f"(555) 123-{4567 + i}" for i in range(40)]
    text = "call " + between.join(numbers)
    found = personal_data.model_spans(text, [], span_model.trained_weights())
    assert [text[a:b] for a, b, _ in found] == numbers


def test_span_model_on_stretches_it_has_not_seen():
    weights = span_model.trained_weights()
    right = said = there = 0
    for text, spans in span_model.training_stretches(200, seed=99):
        stretch = span_model.Stretch(text)
        found = {(stretch.starts[i], stretch.ends[j - 1], kind) for i, j, kind in span_model.best_segments(stretch, weights)}
        right, said, there = right + len(found & set(spans)), said + len(found), there + len(spans)
    assert right / said > 0.95 and right / there > 0.95


def test_web_archive_round_trip(spark):
    long, other = "ü" * 60, "z" * 200
    rows = [(3, "http://a/", long), (1, None, long), (2, "http://b/", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", other)]
    folder = _folder(spark)
    web_archives.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, package_bytes=300)
    found = {r["key"]: r for r in web_archives.read_archive(spark, folder, with_payload=True).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {
        "1": ("response", None), "2": ("revisit", "1"), "3": ("revisit", "1"), "4": ("response", None), "5": ("response", None),
        "6": ("response", None), None: ("response", None)}
    for key, _, html in rows:
        row, payload = found[None if key is None else str(key)], (html or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row["record_type"] == "revisit" or row["payload"] == payload


def test_packing_keeps_every_word_and_every_rule(docs, none):
    placed = sequence_packing.pack(docs, F.length("text"), F.col("source"), F.xxhash64("text"), capacity=700, per_source=2).collect()
    room, length = {}, Counter()
    for r in placed:
        length[r["doc_id"]] += r["length"]
        room.setdefault(r["sequence"], []).append((r["offset"], r["length"], r["doc_id"]))
    assert length == Counter({i: len(t) for i, t in enumerate(TEXTS) if t})
    for pieces in room.values():
        pieces.sort()
        assert all(a[0] + a[1] <= b[0] for a, b in itertools.pairwise(pieces)) and pieces[-1][0] + pieces[-1][1] <= 700
        assert len({TEXTS[i] for _, _, i in pieces}) == len(pieces)
        sources = Counter(("a", "a", "b", None)[i % 4] for _, _, i in pieces)
        assert all(n <= 2 for s, n in sources.items() if s)
    assert sequence_packing.pack(none, F.length("text"), F.col("source"), F.col("text")).count() == 0


def test_repeated_long_rows_get_sequences_of_their_own(spark):
    rows = spark.createDataFrame([(7, 25), (7, 25), (7, 20), (None, 25), (None, 30), (2**60 + 1, 10)], "doc_id long, size long")
    placed = sequence_packing.pack(rows, F.col("size"), F.lit("a"), F.col("doc_id"), capacity=10).collect()
    full = [r for r in placed if r["length"] == 10]
    assert len(full) == len({r["sequence"] for r in full}) == 6 + 5 + 1
    assert Counter(r["doc_id"] for r in full) == {7: 6, None: 5, 2**60 + 1: 1}
    rest = [r for r in placed if r["length"] < 10]
    assert [(r["piece"], r["begin"], r["length"]) for r in rest] == [(2, 20, 5)] * 3
    assert not {r["sequence"] for r in rest} & {r["sequence"] for r in full}
    assert len({r["sequence"] for r in rest if r["doc_id"] == 7}) == 2


def test_urls_are_judged_by_the_list_of_the_day(spark):
    changes = spark.sql("""SELECT * FROM VALUES
        ('spam', 'bad.com', 'add', TIMESTAMP_NTZ'2024-01-10'), ('spam', 'bad.com', 'add', TIMESTAMP_NTZ'2024-01-15'),
        ('spam', 'bad.com', 'remove', TIMESTAMP_NTZ'2024-02-01'), ('adult', 'ok.com/x', 'add', TIMESTAMP_NTZ'2024-01-01'),
        ('adult', NULL, 'add', TIMESTAMP_NTZ'2024-01-01') AS t(list, pattern, action, changed_at)""")
    cases = [("http://www.BAD.com/a", "2024-01-09", []), ("http://www.BAD.com/a", "2024-01-10", ["spam"]), ("http://bad.com", "2024-01-31", ["spam"]),
             ("http://bad.com", "2024-02-01", []), ("http://notbad.com", "2024-01-20", []), ("https://ok.com/x/y?q", "2024-03-01", ["adult"]),
             ("https://ok.com/xy", "2024-03-01", []), (None, "2024-03-01", []), ("http://bad.com", None, [])]
    captures = spark.createDataFrame([(i, u, d) for i, (u, d, _) in enumerate(cases)], "page_id long, url string, day string")
    judged = url_lists.judge_captures(captures.withColumn("fetched_at", F.col("day").cast("timestamp_ntz")), changes)
    assert {r["page_id"]: r["lists"] for r in judged.collect()} == {i: lists for i, (_, _, lists) in enumerate(cases)}


def test_url_entries_match_at_any_depth_and_in_any_spelling(spark):
    deep = "/".join("abcdefghijkl")
    patterns = [f"deep.com/{deep}", "slash.com/a/", "HTTP://Case.com:80/B//c", "gone.com/"]
    changes = spark.createDataFrame([(p, p, "add", "2024-01-01") for p in patterns], "list string, pattern string, action string, day string")
    urls = {f"http://deep.com/{deep}/m?q": patterns[0], f"http://deep.com/{deep[:-2]}": None, "http://slash.com/a/": patterns[1],
            "http://slash.com/a": patterns[1], "http://slash.com/ab": None, "https://case.com/B/c/d": patterns[2],
            "https://case.com/b/c": None, "http://www.gone.com:8080": patterns[3]}
    captures = spark.createDataFrame([(u, "2024-03-01") for u in urls], "url string, day string")
    stamp = F.col("day").cast("timestamp_ntz")
    judged = url_lists.judge_captures(captures.withColumn("fetched_at", stamp), changes.withColumn("changed_at", stamp), key="url")
    assert {r[0]: r["lists"] for r in judged.collect()} == {u: [p] if p else [] for u, p in urls.items()}


def test_fingerprints(docs, none):
    lexicon = lexicon_fingerprints.build_lexicon(docs, least_share=0.01, most_share=0.9)
    prints = lexicon_fingerprints.with_fingerprints(docs, lexicon, {"print": "text"})
    found = {r["doc_id"]: r["print"] for r in prints.collect()}
    assert found[8] == found[9] and found[0] == found[1] == " ".join(["-"] * lexicon_fingerprints.LEXICONS)
    pair = prints.where("doc_id = 8").select(F.col("print").alias("a")).crossJoin(prints.where("doc_id in (12, 40)").select("doc_id", F.col("print").alias("b")))
    near = {r["doc_id"]: r["n"] for r in pair.select("doc_id", lexicon_fingerprints.likeness(F.col("a"), F.col("b")).alias("n")).collect()}
    assert 1 >= near[12] > near[40] >= 0
    assert lexicon_fingerprints.with_fingerprints(none, lexicon_fingerprints.build_lexicon(none), {"print": "text"}).count() == 0


def test_fingerprints_use_every_term_of_the_band(spark):
    terms = [f"term{i}" for i in range(60)]
    rows = [(i, t) for i, t in enumerate(terms * 2)] + [(200, "rare one"), (201, "other two"), (202, "One rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    lexicon = lexicon_fingerprints.build_lexicon(docs.where("doc_id < 202"))
    assert sum(map(len, lexicon.first()["lexicon"])) == len(terms)
    found = {r["doc_id"]: r["print"] for r in lexicon_fingerprints.with_fingerprints(docs, lexicon, {"print": "text"}).collect()}
    assert all(found[i] == found[i + 60] for i in range(60)) and len({found[i] for i in range(60)}) == 60
    pairs = spark.createDataFrame([(found[200], found[201]), (found[200], found[202]), (found[200], found[0])], "a string, b string")
    assert [r[0] for r in pairs.select(lexicon_fingerprints.likeness(F.col("a"), F.col("b"))).collect()] == [0.0, 1.0, 0.0]


def test_each_token_goes_to_the_line_that_holds_most_of_it(spark, tokenizer):
    plain, draw = Tokenizer.from_file(tokenizer), random.Random(8)
    texts = ["", "\n\n", "one line", *("".join(draw.choices(["a", "be ", "\n", "\n\n", "é日", " ", ".", "\n \n"], k=draw.randrange(40))) for _ in range(300))]
    expected = []
    for key, text in enumerate(texts):
        spans, at = [], 0
        for line in text.split("\n"):
            spans += [(at, at + len(line))] if line else []
            at += len(line) + 1
        counts = Counter()
        for begin, end in plain.encode(text, add_special_tokens=False).offsets:
            shared = [min(end, b) - max(begin, a) for a, b in spans]
            counts[shared.index(max(shared)) if shared and max(shared) > 0 else None] += 1
        expected += [(key, i, *span, counts[i]) for i, span in enumerate(spans)] + ([(key, None, None, None, counts[None])] if counts[None] else [])
    found = section_tokens.count_section_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_special_tokens_in_a_text_are_encoded_as_such(tokenizer):
    assert encoder(read_tokenizer(tokenizer)).ids(["a <|endoftext|> b"])[0].tolist() == Tokenizer.from_file(tokenizer).encode(
        "a <|endoftext|> b", add_special_tokens=False).ids


def test_very_long_runs_take_seconds(spark, tokenizer):
    # Made-up texts: a million digits, a million letters beside an at sign, and 100,000 lines.
    texts = ["1.2.3." + "7" * 1_000_000, "x@y " + "a" * 1_000_000, "line\n" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    start = time.perf_counter()
    assert personal_data.find_personal_data(docs).agg(F.sum("n_email"), F.sum("n_ip")).first()[:] == (0, 0)
    assert section_tokens.count_section_tokens(docs.where("doc_id = 2"), tokenizer).count() == 100_001
    assert time.perf_counter() - start < 60


def test_patterns_equal_their_plain_forms():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    draw = random.Random(1)
    for _ in range(20_000):
        text = "".join(draw.choices(["a", "@", ".", "1", "25", "-", " ", "b.c", "0", "%"], k=draw.randrange(20)))
        plain = [(m.start(), m.end(), "email") for m in email.finditer(text)]
        plain += [(m.start(), m.end(), "ip") for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert sorted(plain) == sorted(s for s in personal_data.pattern_spans(text) if s[2] in ("email", "ip")), text


def test_stop_words_count_only_in_languages_of_the_list(spark):
    text = " ".join(f"слово{i}" for i in range(60))  # made-up words
    docs = spark.createDataFrame([(1, text, "ru"), (2, text, "en"), (3, text, None)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in quality_rules.keep_good(docs, language="lang").collect()} == {1, 3}
    assert quality_rules.keep_good(docs).count() == 0


def test_repeated_captures_stay_apart(spark):
    captures = spark.createDataFrame([(1, "http://a.com/", None)] * 3, "page_id long, url string, fetched_at timestamp_ntz")
    changes = spark.createDataFrame([], "list string, pattern string, action string, changed_at timestamp_ntz")
    assert url_lists.judge_captures(captures, changes).count() == 3


def test_records_are_dated(spark):
    folder = _folder(spark)
    pages = spark.createDataFrame([(1, "u", "x", "2024-02-03 04:05:06"), (2, "u", "y", None)], "page_id long, url string, html string, day string")
    web_archives.write_archive(pages.withColumn("at", F.col("day").cast("timestamp_ntz")), folder, fetched_at="at")
    dates = {r["key"]: r["date"] for r in web_archives.read_archive(spark, folder).collect()}
    assert dates["1"] == "2024-02-03T04:05:06Z" and re.fullmatch(r"20\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ", dates["2"])

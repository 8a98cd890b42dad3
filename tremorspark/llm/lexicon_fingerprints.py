"""I-Match fingerprints: hashes of a text's mid-frequency terms over random lexicons.

Very rare and very common terms say little about whether two texts are the same
document, so only terms within a band of document frequency count: the lexicon.
It is split at random into small lexicons, which together cover all of it. For each, a
text's distinct terms are sorted and hashed, and the hashes together are the
fingerprint. An edit changes the hashes of the lexicons whose terms it touches and
leaves the others. A text without any term of the lexicon has one hash, of all its
terms, so that it is like texts with the same terms only.

A term must be in at least ``least_share`` of all documents, so the lexicon holds
at most (mean distinct terms of a document) / ``least_share`` terms, however many
documents there are. That is why it can be sent to every task.

Only Spark functions are used, and fingerprints are made row by row. Odd rows: a
null or empty text has no terms and an empty fingerprint; repeated rows get equal
ones; without documents the lexicon is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorspark.llm.words import words

#: Each small lexicon holds one in so many terms. Small ones survive edits.
LEXICONS = 160
#: Lexicons whose terms are picked out together before they are told apart.
SHELF = 10
BUCKETS = 8192
LEAST_SHARE, MOST_SHARE = 0.001, 0.1


def _terms(text: Column) -> Column:
    """Hashes of the distinct terms."""
    return F.array_distinct(F.transform(words(F.lower(text)), lambda w: F.xxhash64(w)))


def _lexicon_of(term: Column) -> Column:
    return F.pmod(term, F.lit(LEXICONS))


def _bucket(term: Column) -> Column:
    return F.pmod(F.shiftright(term, 20), F.lit(BUCKETS)).cast("int")


def build_lexicon(docs: DataFrame, text: str = "text", least_share: float = LEAST_SHARE,
                  most_share: float = MOST_SHARE) -> DataFrame:
    """One row with the lexicon as an array of buckets, from all of ``docs``."""
    total = docs.agg(F.count("*").alias("n"))
    counts = docs.select(F.explode(_terms(F.col(f"`{text}`"))).alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    band = counts.crossJoin(F.broadcast(total)).where(
        (F.col("df") > 1) & (F.col("df") >= F.col("n") * least_share) & (F.col("df") <= F.greatest(F.col("n") * most_share, F.lit(2))))
    filled = band.groupBy(_bucket(F.col("term")).alias("bucket")).agg(F.sort_array(F.collect_list("term")).alias("terms"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("id")).join(
        filled, F.col("id") == F.col("bucket"), "left")
    rows = F.sort_array(F.collect_list(F.struct("id", F.coalesce("terms", F.array().cast("array<bigint>")).alias("terms"))))
    return every.agg(F.transform(rows, lambda r: r["terms"]).alias("lexicon"))


def with_fingerprints(docs: DataFrame, lexicon: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint column for each text column of ``texts`` (new name: text)."""
    every = {f"_terms_{name}": _terms(F.col(f"`{text}`")) for name, text in texts.items()}
    known = {f"_known_{name}": F.sort_array(F.filter(
                 F.col(f"_terms_{name}"), lambda h: F.array_contains(F.get(F.col(f"_lexicon_{name}"), _bucket(h)), h)))
             for name in texts}

    def part(terms: Column) -> Column:
        return F.when(F.size(terms) > 0, F.right(F.lpad(F.hex(F.xxhash64(terms)), 16, "0"), F.lit(8))).otherwise("-")

    def numbers(count: int) -> Column:
        return F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint"))

    def joined(terms: Column, all_terms: Column) -> Column:
        shelves = F.transform(numbers(LEXICONS // SHELF), lambda s: F.struct(
            s.alias("s"), F.filter(terms, lambda h: F.floor(_lexicon_of(h) / SHELF) == s).alias("terms")))
        parts = F.flatten(F.transform(shelves, lambda shelf: F.transform(numbers(SHELF), lambda k: part(
            F.filter(shelf["terms"], lambda h: _lexicon_of(h) == shelf["s"] * SHELF + k)))))
        alone = F.concat(F.array(part(F.sort_array(all_terms))), F.array_repeat(F.lit("-"), LEXICONS - 1))
        return F.array_join(F.when(F.size(terms) > 0, parts).otherwise(alone), " ")

    prints = {name: joined(F.col(f"_known_{name}"), F.col(f"_terms_{name}")) for name in texts}
    # Read once each, these columns are used in place; a shared one would be copied into every row.
    lexicons = {f"_lexicon_{name}": lexicon.scalar() for name in texts}
    return docs.withColumns(every).withColumns(lexicons).withColumns(known).drop(*lexicons) \
        .withColumns(prints).drop(*every, *known)


def likeness(one: Column, other: Column) -> Column:
    """Share of the small lexicons with a term of either text in which the hashes agree, 0 to 1."""
    pairs = F.filter(F.arrays_zip(F.split(one, " ").alias("a"), F.split(other, " ").alias("b")), lambda p: (p["a"] != "-") | (p["b"] != "-"))
    same = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(one == other, F.lit(1.0)).when(F.size(pairs) > 0, same / F.size(pairs)).otherwise(F.lit(0.0))

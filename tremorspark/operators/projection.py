"""Column-level reshaping: renaming, aligning a cleaned table to the catalog's
columns, labelling rows with their source, and typing numbers.

Everything here is a single ``select``: no data moves between tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorspark.functions.numeric import plain_decimal
from tremorspark.sources.landed import HEADER_ALIASES
from tremorspark.sources.schemas import CATALOG_ROW_SCHEMA


def reshape_columns(df: DataFrame, drop: Sequence[str] = (), rename: Mapping[str, str] | None = None,
                    title_case_names: bool = False, order: Sequence[str] | None = None) -> DataFrame:
    """Drop, rename, title-case and reorder columns (names only; values as is).
    Renaming happens before title-casing; ``order`` lists the final names that
    come first, the others follow in their current order."""
    rename = dict(rename or {})
    kept = [c for c in df.columns if c not in set(drop)]
    final = {}
    for c in kept:
        name = rename.get(c, c)
        if title_case_names and c not in rename:
            name = name.title()
        final[c] = name
    out = df.select(*[F.col(f"`{c}`").alias(n) for c, n in final.items()])
    if order:
        first = [c for c in order if c in out.columns]
        out = out.select(*first, *[c for c in out.columns if c not in first])
    return out


def coalesce_aliases(df: DataFrame, aliases: Mapping[str, str] = HEADER_ALIASES) -> DataFrame:
    """Merge columns that are aliases of one target: the target takes the first
    non-null value among them, left to right in column order; other columns stay.

    Columns are renamed by position first, because names such as 'Region' and
    'region' are the same name to a case-insensitive session."""
    names = df.columns
    positional = df.toDF(*[f"_c{i}" for i in range(len(names))])
    targets: dict[str, list[int]] = {}
    for i, c in enumerate(names):
        targets.setdefault(aliases.get(c, c), []).append(i)
    cols = []
    for target, idx in targets.items():
        merged = F.coalesce(*[F.col(f"_c{i}") for i in idx]) if len(idx) > 1 else F.col(f"_c{idx[0]}")
        cols.append(merged.alias(target))
    return positional.select(*cols)


def conform_schema(df: DataFrame, aliases: Mapping[str, str] = HEADER_ALIASES) -> DataFrame:
    """A cleaned table in catalog layout: alias columns merged, catalog columns
    missing from the table added as null, each cast to its catalog type (numbers
    parsed as plain decimals, unparseable text null), in catalog order."""
    merged = coalesce_aliases(df, aliases)
    out = []
    for f in CATALOG_ROW_SCHEMA.fields:
        if f.name not in merged.columns:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.dataType.typeName() == "double" and dict(merged.dtypes)[f.name] == "string":
            out.append(plain_decimal(f.name).alias(f.name))
        elif f.dataType.typeName() == "timestamp_ntz" and dict(merged.dtypes)[f.name] == "string":
            out.append(F.try_to_timestamp(F.col(f.name)).cast("timestamp_ntz").alias(f.name))
        else:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return merged.select(*out)


def tag_source(df: DataFrame, label: str, column: str = "source") -> DataFrame:
    """Add (or replace) a constant source label."""
    return df.withColumn(column, F.lit(label))


def normalize_labels(cat: DataFrame) -> DataFrame:
    """Lower-case the category label and make the source text."""
    return cat.withColumns({"category": F.lower("category"), "source": F.col("source").cast("string")})


def drop_missing_keys(df: DataFrame, keys: Sequence[str] = ("time", "latitude", "longitude")) -> DataFrame:
    """Rows with a value in every key column."""
    return df.na.drop(subset=list(keys))


def coerce_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Named text columns (or every text column) as plain-decimal doubles; text
    that is not a plain decimal number becomes null instead of failing."""
    types = dict(df.dtypes)
    chosen = [c for c in (columns or [c for c, t in df.dtypes if t == "string"])]
    return df.withColumns({c: plain_decimal(c) if types[c] == "string" else F.col(c).cast("double")
                           for c in chosen})

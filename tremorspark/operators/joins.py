"""Joining event rows with a table that has one row per key (per layout, file or group)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_per_key(big: DataFrame, per_key: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """``big`` joined with ``per_key`` on the ``on`` columns, a null key matching a null key.

    Nothing is kept or measured here, so both sides always come from the same state
    of their files. Adaptive execution sends the per-key table to every task when it
    turns out small, and splits the partitions of hot keys when it does not.
    """
    right = per_key.select(*[F.col(k).alias(f"_r_{k}") for k in on],
                           *[c for c in per_key.columns if c not in on])
    cond = [big[k].eqNullSafe(right[f"_r_{k}"]) for k in on]
    return big.join(right, cond, how).drop(*[f"_r_{k}" for k in on])

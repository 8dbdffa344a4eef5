"""Equi-joins used by the models.

No join here forces a strategy: the planner (with adaptive execution) broadcasts a
side only after measuring it, and splits skewed partitions of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.aggregate import dedupe_by_key

Pairs = Sequence[tuple[str, str]]


def _condition(left: DataFrame, right: DataFrame, pairs: Pairs) -> Column:
    cond = None
    for lcol, rcol in pairs:
        term = left[lcol] == right[rcol]
        cond = term if cond is None else cond & term
    return cond


def match_inner(events: DataFrame, catalog: DataFrame, pairs: Pairs) -> DataFrame:
    """Exact match on every pair; unmatched events vanish, several matches fan out."""
    return events.join(catalog, _condition(events, catalog, pairs), "inner")


def match_left(events: DataFrame, catalog: DataFrame, pairs: Pairs) -> DataFrame:
    """Exact match on every pair; unmatched events keep NULL catalog columns, several fan out."""
    return events.join(catalog, _condition(events, catalog, pairs), "left")


def salted_match_left(events: DataFrame, catalog: DataFrame, pairs: Pairs, spread: Sequence[str],
                      buckets: int) -> DataFrame:
    """``match_left`` with explicit salting, for keys too hot for
    adaptive skew handling.

    Each catalog row is repeated once per salt value 0..buckets-1; each event
    takes one salt from a hash of its ``spread`` columns. An event therefore meets
    every catalog row of its key exactly once, while one hot key is spread over
    ``buckets`` join partitions. The repeated side is the catalog, never the events.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("_salt")
    salted_catalog = catalog.select("*", salts)
    salted_events = events.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(buckets)))
    cond = _condition(salted_events, salted_catalog, pairs) & (salted_events["_salt"] == salted_catalog["_salt"])
    return salted_events.join(salted_catalog, cond, "left").drop(salted_events["_salt"]).drop(salted_catalog["_salt"])


def lookup_first(events: DataFrame, catalog: DataFrame, pairs: Pairs, order: Sequence[Column]) -> DataFrame:
    """Exactly one row per event: the first catalog match by ``order``, or NULLs.

    The catalog is first reduced to one row per match key, so the join cannot fan out.
    """
    keys = [rcol for _, rcol in pairs]
    unique = dedupe_by_key(catalog, keys, order)
    return events.join(unique, _condition(events, unique, pairs), "left")


def conform_keys(df: DataFrame, key: str, *others: tuple[DataFrame, str]) -> DataFrame:
    """Keep rows whose ``key`` occurs in every other table (NULL keys drop).

    The other tables are reduced to their distinct keys before any exchange, so a key
    that most of their rows share costs one row per task."""
    out = df
    for other, other_key in others:
        keys = other.select(F.col(other_key).alias("_conform_key")).where(F.col("_conform_key").isNotNull()).distinct()
        out = out.join(keys, out[key] == keys["_conform_key"], "left_semi")
    return out


def translate_key(df: DataFrame, bridge: DataFrame, from_col: str, to_col: str,
                  df_col: str | None = None) -> DataFrame:
    """Swap ``df_col`` (default ``from_col``) for ``to_col`` through a non-unique bridge."""
    df_col = df_col or from_col
    pairs = bridge.select(F.col(from_col).alias("_from"), F.col(to_col).alias(to_col)).distinct()
    joined = df.join(pairs, df[df_col] == pairs["_from"], "inner")
    return joined.drop(df_col, "_from")

"""A reproducible global shuffle that deals rows to shards.

Rows are numbered in a fixed order. A Feistel network permutes the numbers 0 to n-1
(walking its cycle until the value lies below n), and the permuted position gives
shard and slot. Any row's place, and the row at any place, can be computed alone.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import mix
from starmart.operators.ids import dense_ids

ROUNDS = 6


class Permutation:
    """A seeded permutation of 0..n-1 that is computed value by value."""

    def __init__(self, n: int, seed: int):
        self.n = n
        self.half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        self.keys = [int(k) for k in mix(np.arange(1, ROUNDS + 1, dtype=np.uint64), seed % 2**63)]

    def _pass(self, values: np.ndarray, keys: list[int], back: bool) -> np.ndarray:
        left, right = values >> self.half, values & self.mask
        for key in keys:
            if back:
                left, right = right ^ (mix(left, key) & self.mask), left
            else:
                left, right = right, left ^ (mix(right, key) & self.mask)
        return (left << self.half) | right

    def _walk(self, values: np.ndarray, keys: list[int], back: bool) -> np.ndarray:
        out = self._pass(np.asarray(values, dtype=np.uint64), keys, back)
        while (outside := out >= self.n).any():
            out[outside] = self._pass(out[outside], keys, back)
        return out.astype(np.int64)

    def forward(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the given row numbers."""
        return self._walk(rows, self.keys, back=False)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Row numbers at the given positions."""
        return self._walk(positions, self.keys[::-1], back=True)


def shuffle_to_shards(df: DataFrame, order: Sequence[Column], shards: int, seed: int = 0) -> DataFrame:
    """Deal all rows to ``shards`` shards in a shuffled order that depends only on data and seed.

    Adds ``row_number`` (from 0, by ``order``), ``shard`` and ``slot`` (gapless from 0 in each
    shard); shard sizes differ by one row at most. Columns of these names are replaced. Pass
    only the columns needed to order and to find the rows again: they are sorted. Rows equal in
    all of ``order`` are interchangeable. An empty table gives an empty one.
    """
    numbered = dense_ids(df.drop("row_number", "shard", "slot"), "row_number", order)
    permutation = Permutation(df.count(), seed)

    @F.pandas_udf("long")
    def position(rows: pd.Series) -> pd.Series:
        return pd.Series(permutation.forward(rows.to_numpy()))

    placed = numbered.withColumn("_position", position("row_number"))
    return (placed.withColumn("shard", (F.col("_position") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_position") / shards).cast("long")).drop("_position"))

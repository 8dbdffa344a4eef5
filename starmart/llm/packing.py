"""Packing of tokenised documents into sequences of a fixed length, by minimum bin slack.

Each sequence starts with the longest piece left; a bitset subset-sum over the available
lengths then finds the fullest combination that still fits, and it is removed. Only the
histogram of piece lengths (at most one count per length) is needed to plan all sequences,
so a combination is applied as often as the counts allow and the plan stays small at any
corpus size. Pieces find their place in the plan by their rank among equally long ones.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import texts
from starmart.llm.tokens import encoder_for
from starmart.session import work_dir

END_OF_DOCUMENT = 0


def fullest(counts: dict[int, int], capacity: int) -> Counter:
    """Lengths (with repeats) whose sum comes closest to ``capacity`` without passing it."""
    reached, steps = 1, []  # bit n: some combination has length n
    mask = (1 << (capacity + 1)) - 1
    for length in sorted((n for n in counts if n <= capacity), reverse=True):
        left, take = min(counts[length], capacity // length), 1
        while left:  # powers of two reach every number of copies
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= (reached << (length * take)) & mask
            left, take = left - take, take * 2
        if reached >> capacity:
            break
    chosen, total = Counter(), reached.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for all pieces of each length.

    A row says: pieces of ``length`` with ranks from ``rank`` on go, ``copies`` to each
    sequence, to the sequences from ``sequence`` on, starting there at ``offset``.
    """
    left = {length: n for length, n in counts.items() if n}
    used, rows, sequence = Counter(), [], 0
    while left:
        longest = max(left)
        rest = {**left, longest: left[longest] - 1}
        chosen = fullest({k: v for k, v in rest.items() if v}, capacity - longest) + Counter([longest])
        times = min(left[length] // copies for length, copies in chosen.items())
        offset = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], copies, sequence, offset))
            offset += length * copies
            used[length] += copies * times
            left[length] -= copies * times
            if not left[length]:
                del left[length]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "copies", "sequence", "offset"], dtype="int64")


def _cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece: a shorter first one, then full ones."""
    first = total % capacity or capacity
    return [(0, first), *((at, capacity) for at in range(first, total, capacity))]


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack the token ids of all texts, each followed by an end id, into full sequences.

    Returns a row per piece: the document's id, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of the little-endian 32-bit ids),
    ``sequence_id`` and ``offset``. Only documents longer than ``capacity`` are cut. NULL and
    empty texts are a single end id. Repeated rows are packed as often as they occur.
    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    names = ["piece", "start", "length", "ids_crc32", "part", "rank"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, part = encoder_for(path), Counter(), TaskContext.get().partitionId()
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        try:
            for batch in batches:
                source, rows = [], []
                for row, text in enumerate(texts(batch.column(1))):
                    ids = encoder.encode(text.decode()) + end
                    for piece, (start, length) in enumerate(_cut(len(ids) // 4, capacity)):
                        source.append(row)
                        rows.append((piece, start, length, zlib.crc32(ids[start * 4:(start + length) * 4]), part, seen[length]))
                        seen[length] += 1
                columns = np.array(rows, dtype=np.int64).reshape(-1, len(names)).T
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source, pa.int64())), *map(pa.array, columns)],
                                                 [id_col, *names])
        finally:
            encoder.forget()

    id_type = docs.schema[id_col].dataType.simpleString()
    stored = f"{work_dir(spark, 'packing')}/pieces"
    (docs.select(id_col, text_col)
     .mapInArrow(encode, f"`{id_col}` {id_type}, " + ", ".join(f"{n} long" for n in names))
     .write.parquet(stored))
    pieces = spark.read.parquet(stored)

    sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank"))
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity).sort_values(["length", "rank"])
    shared = spark.sparkContext.broadcast({c: plan[c].to_numpy() for c in plan})

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        plan, length, rank = shared.value, length.to_numpy(), rank.to_numpy()
        order = np.rec.fromarrays([plan["length"], plan["rank"]])
        at = np.searchsorted(order, np.rec.fromarrays([length, rank], dtype=order.dtype), side="right") - 1
        sequence, copy = np.divmod(rank - plan["rank"][at], plan["copies"][at])
        return pd.DataFrame({"sequence_id": plan["sequence"][at] + sequence, "offset": plan["offset"][at] + copy * length})

    placed = pieces.join(starts, ["length", "part"]).withColumn("place", place("length", F.col("rank") + F.col("first_rank")))
    return placed.select(id_col, F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32",
                         "place.sequence_id", "place.offset")

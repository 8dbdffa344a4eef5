"""Small text helpers shared by the Python-side operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each value of an Arrow string column; NULL gives empty bytes."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def mix(values: np.ndarray, key: int = 0) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = values + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
LETTERS = mix(np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8).astype(np.uint64) + np.uint64(1))
BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(column: pa.Array, slice_bytes: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """64-bit hashes of all words of a text column, and how many each text has.

    Words stand between ASCII white space, with A-Z lower-cased; a NULL text has none. Comes in
    slices of whole texts. A word's hash is a polynomial of its letters, cut out of the running
    sum over the slice, so no word is handled alone.
    """
    array = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(array):
        return
    ends = np.frombuffer(array.buffers()[1], dtype=np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(array.buffers()[2] or b"", dtype=np.uint8)
    power = back = np.empty(0, dtype=np.uint64)
    first = 0
    while first < len(array):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + slice_bytes, side="right")) - 1)
        part, edges = data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        if len(part) > len(power):
            power, back = _powers(BASE, len(part)), _powers(pow(BASE, -1, 2**64), len(part))
        letter = np.append(~BLANK[part], False)
        begins, stops = letter.copy(), letter[:-1].copy()
        begins[1:] &= ~letter[:-1]
        stops &= ~letter[1:]
        inner = edges[:-1][edges[:-1] < edges[1:]]  # where texts that are not empty begin
        begins[inner] = letter[inner]
        inner = edges[1:][edges[:-1] < edges[1:]] - 1
        stops[inner] = letter[inner]
        begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(LETTERS[part] * power[:len(part)], dtype=np.uint64)])
        yield mix((sums[stops] - sums[begins]) * back[begins]), np.diff(np.searchsorted(begins, edges))
        first = last


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each group of equal ``keys``, from batches that are sorted by them.

    Only one group is held at a time, whatever the number of groups.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changed = np.zeros(batch.num_rows - 1, dtype=bool)
        for column in columns:
            changed |= column[1:] != column[:-1]
        edges = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        if held and last != tuple(c[0] for c in columns):
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(edges[:-2], edges[1:-1], strict=True):
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held = []
        held.append(batch.slice(edges[-2]))
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.Table.from_batches(held)


def bounded_sample(df: DataFrame, id_col: str, most: int) -> DataFrame:
    """All rows if there are at most ``most``, else about that many, chosen by a hash of the id."""
    rows = df.count()
    if rows <= most:
        return df
    return df.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(most / rows * (1 << 30)))

"""Periodic runs of words in texts, and texts without the repeats.

A run is a stretch of words that repeats itself with a period, as in "ha ha ha ha ha ha".
A text is exploded into overlapping tiles for each octave of periods (from 2**k to less than
2**(k+1) words), longer ones for longer periods. Each tile is solved alone: from boundaries every 2**k
words on, a block is looked for again at the distances of the octave, and how far the
text agrees with itself at that distance gives a fragment of a run. Fragments are then
shuffled by text and period and stitched together where they overlap by a period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.lines import hashes
from starmart.llm.text import mix, texts

WORDS = r"[^\x20\x09-\x0D]+"
LEAST_WORDS, LEAST_PERIODS = 6, 4
FRAGMENT = "high long, low long, period long, start long, stop long"


def _agreement(words: np.ndarray, at: np.ndarray, shift: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many of the places ``at + steps``, in order, hold the same word as the place ``shift`` after them."""
    places = at[:, None] + steps
    differs = words[places] != words[places + shift[:, None]]
    return np.where(differs.any(axis=1), differs.argmax(axis=1), len(steps))


def fragments(words: np.ndarray, octave: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and period of repeating stretches, in order, with periods of one octave.

    Finds every stretch of four periods or more whole; its period is the least of the octave.
    Any block of two octave widths that lies in such a stretch comes again one period later.
    If it came again at two distances of the octave, the stretch would also have a shorter period that
    divides the larger distance, so only the first one matters.
    """
    width = 1 << octave
    # Words that occur only once surround the text, so that no stretch passes its ends.
    single = mix(np.arange(7 * width, dtype=np.uint64) + np.uint64(1 << 63))
    words = np.concatenate([single[:width], words, single[width:]])
    boundaries = (len(words) - 6 * width) // width
    blocks = words
    for half in (1 << np.arange(octave + 1)).tolist():
        blocks = mix(blocks[:-half] * np.uint64(3) + blocks[half:])
    blocks = blocks[width:]
    again = blocks[width:width * (boundaries + 1)].reshape(boundaries, width) == blocks[:width * boundaries:width, None]
    found = np.flatnonzero(again.any(axis=1))
    period = width + again[found].argmax(axis=1)
    at = (found + 1) * width
    start = at - _agreement(words, at, period, -1 - np.arange(width))
    stop = at + period + 2 * width + _agreement(words, at + 2 * width, period, np.arange(width))
    first = np.flatnonzero(np.append(True, (period[1:] != period[:-1]) | (start[1:] > stop[:-1] - period[1:]))[:len(at)])
    last = np.append(first[1:], len(at))[:len(first)] - 1
    return start[first] - width, stop[last] - width, period[first]


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments of all tiles (high, low, octave, start, words)."""
    for batch in batches:
        octaves, words = batch.column("octave").to_numpy(), batch.column("words")
        edges, values = words.offsets.to_numpy(), words.values.to_numpy().view(np.uint64)
        for octave in np.unique(octaves).tolist():
            rows = np.flatnonzero(octaves == octave)
            sizes = edges[rows + 1] - edges[rows]
            # Tiles one after another, each followed by a word that occurs nowhere else.
            places = np.cumsum(sizes + 1) - sizes - 1
            joined = mix(np.arange(int(sizes.sum()) + len(rows), dtype=np.uint64) + np.uint64(1 << 62))
            for row, place, size in zip(rows.tolist(), places.tolist(), sizes.tolist(), strict=True):
                joined[place:place + size] = values[edges[row]:edges[row] + size]
            start, stop, period = fragments(joined, octave)
            tile = np.searchsorted(places, start, side="right") - 1
            move = batch.column("start").to_numpy()[rows[tile]] - places[tile]
            source = pa.array(rows[tile])
            yield pa.RecordBatch.from_arrays([batch.column("high").take(source), batch.column("low").take(source), pa.array(period),
                                              pa.array(start + move), pa.array(stop + move)], ["high", "low", "period", "start", "stop"])


def _tiles(docs: DataFrame, id_col: str, text_col: str, tile_words: int) -> DataFrame:
    """Overlapping tiles of word hashes for each octave of periods that fits into the text four times."""
    high, low = hashes(F.col(id_col), F.col(text_col))
    words = F.transform(F.regexp_extract_all(F.col(text_col), F.lit(WORDS), F.lit(0)), lambda word: F.xxhash64(word))
    hashed = docs.select(high.alias("high"), low.alias("low"), words.alias("all")).where(F.size("all") >= LEAST_WORDS)
    size = F.size("all")
    octaves = F.sequence(F.lit(0), F.floor(F.log2(size / LEAST_PERIODS)).cast("int"))
    by_octave = hashed.select("*", F.explode(octaves).alias("octave"))
    width = F.expr("shiftleft(1, octave)")
    # A boundary's block and the agreement around it take less than six widths.
    length = F.greatest(F.lit(tile_words), 16 * width)
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("all") - 6 * width), length - 6 * width)
    placed = by_octave.select("*", F.explode(starts).alias("start"))
    return placed.select("high", "low", "octave", F.col("start").cast("long").alias("start"),
                         F.slice("all", F.col("start") + 1, length).alias("words"))


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tile_words: int = 4096) -> DataFrame:
    """All periodic runs: (high, low) from ``lines.hashes`` of id and text, ``start``, ``length`` and ``period`` in words.

    A run has at least six words and four periods, its period is the least one, and no neighbouring word
    continues it. Repeated rows share their runs.
    """
    found = _tiles(docs, id_col, text_col, tile_words).mapInArrow(_solve, FRAGMENT)
    by_period = Window.partitionBy("high", "low", "period").orderBy("start", "stop")
    before = F.max("stop").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= before - F.col("period"), 0).otherwise(1)
    stitched = (found.withColumn("opens", opens).withColumn("run", F.sum("opens").over(by_period))
                .groupBy("high", "low", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    length = F.col("stop") - F.col("start")
    # A stretch is also found with multiples of its period, from the same start to the same stop.
    return (stitched.where(length >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
            .groupBy("high", "low", "start", "stop").agg(F.min("period").alias("period"))
            .select("high", "low", "start", length.alias("length"), "period"))


def _keep_first_periods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = batch.column("runs")
        start, length, period = (runs.values.field(name).to_numpy() for name in ("start", "length", "period"))
        edges, kept = runs.offsets.to_numpy(), []
        for row, text in enumerate(texts(batch.column("text"))):
            words, own = text.split(), slice(edges[row], edges[row + 1])
            if edges[row] < edges[row + 1]:
                # The number of runs that a word repeats in, from where those parts begin and end.
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, start[own] + period[own], 1)
                np.add.at(change, start[own] + length[own], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([batch.column("id"), runs, pa.array(kept, pa.string())], ["id", "runs", "collapsed"])


def collapse_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tile_words: int = 4096) -> DataFrame:
    """The periodic runs of each text (see ``find_runs``), and its words without what they repeat.

    Returns for each row the id, ``runs`` (start, length and period in words, by start and then period) and
    ``collapsed``: the words outside of runs and the first period of each run, joined by blanks,
    unless another run repeats them. NULL and blank texts have no runs and collapse to an empty
    text. Other columns are not used.
    """
    one = F.struct("start", "period", "length")
    by_text = find_runs(docs, id_col, text_col, tile_words).groupBy("high", "low").agg(F.sort_array(F.collect_list(one)).alias("runs"))
    high, low = hashes(F.col(id_col), F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), high.alias("high"), low.alias("low"))
    joined = rows.join(by_text, ["high", "low"], "left").select("id", "text", F.coalesce("runs", F.array()).alias("runs"))
    id_type = docs.schema[id_col].dataType.simpleString()
    done = joined.mapInArrow(_keep_first_periods, f"id {id_type}, runs array<struct<start: long, period: long, length: long>>, collapsed string")
    return done.select(F.col("id").alias(id_col), "runs", "collapsed")

"""An n-gram language model in a trie of Elias-Fano coded levels.

The first level holds the hashes and exact counts of all words. Each further level holds
the successors of the entries before it: an entry is found by its context's place among the
contexts of its shard and by the following word. Successor probabilities are discounted and
quantised to one byte; what a context's successors leave over goes to the shorter context, so
the probabilities of every context sum to one. Levels are counted and written by tasks, shard
by shard, to the shared work folder, and memory-mapped where texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.monotone import Monotone
from starmart.llm.store import map_arrays, write_arrays
from starmart.llm.text import runs, word_hashes
from starmart.session import work_dir

END = 0x5BD1E9955BD1E995  # stands for the token that ends every text and precedes its first word
SMOOTHING, DISCOUNT = 0.1, 0.5
SLICE = 1 << 21  # bytes of text that are split into words at once
GROUP = 1 << 19  # tokens looked up at once: each shard of the model is visited once for all of them


def steps(total: int) -> np.ndarray:
    """What the quantised probabilities of a model of ``total`` tokens stand for. The lowest is the
    probability of a successor found once after a context that fills the whole training text, so
    that no successor falls below it."""
    least = (1 - DISCOUNT) / total
    return np.concatenate([[least], np.exp(np.linspace(np.log(least), 0, 256)[1:])])


def tokens(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of whole texts of a column: distinct token hashes, each token's place among them, and
    token counts per text. Every text ends with the end token."""
    streams: list[np.ndarray] = []
    lengths: list[np.ndarray] = []

    def group() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = *np.unique(np.concatenate(streams), return_inverse=True), np.concatenate(lengths)
        streams.clear()
        lengths.clear()
        return found

    for hashes, counts in word_hashes(column, SLICE):
        streams.append(np.insert((hashes >> np.uint64(1)).astype(np.int64), np.cumsum(counts), END))
        lengths.append(counts + 1)
        if sum(map(len, streams)) >= GROUP:
            yield group()
    if streams:
        yield group()


class Mapped:
    """Something whose ``shards`` are mapped anew in each process."""

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "shards"}


class Level(Mapped):
    """Successors of the previous level's entries, in shards of ascending keys
    (context * words + word)."""

    def __init__(self, folder: str, layouts: list[str], bounds: np.ndarray, sizes: np.ndarray, split: dict[int, float], n_words: int,
                 steps: np.ndarray):
        self.folder, self.layouts, self.bounds, self.split, self.n_words, self.steps = folder, layouts, bounds, split, n_words, steps
        self.starts = np.concatenate([[0], np.cumsum(sizes)])

    @cached_property
    def shards(self) -> list[tuple[Monotone, Monotone, dict[str, np.ndarray]]]:
        out = []
        for layout in self.layouts:
            arrays = map_arrays(self.folder, layout)
            part = lambda name: Monotone({k.split(".")[1]: v for k, v in arrays.items() if k.startswith(f"{name}.")})
            out.append((part("contexts"), part("successors"), arrays))
        return out

    def find(self, contexts: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per pair the entry (or -1), its probability (or 0) and the share left to the shorter context."""
        known = np.flatnonzero(contexts >= 0)
        # A word that was never seen is looked up as word 0, for the share its context leaves over.
        keys, back = np.unique(contexts[known] * self.n_words + np.maximum(following[known], 0), return_inverse=True)
        at, shares, left = np.full(len(keys), -1), np.zeros(len(keys)), np.ones(len(keys))
        # Ascending keys lie shard by shard, and context by context within one.
        cuts = np.concatenate([[0], np.searchsorted(keys, self.bounds), [len(keys)]])
        for number in np.flatnonzero(np.diff(cuts)):
            start, stop = cuts[number], cuts[number + 1]
            heads, successors, arrays = self.shards[number]
            distinct, first, sizes = _contexts(keys[start:stop], self.n_words)
            place = heads.find_ascending(distinct)
            held = place >= 0
            own = start + np.flatnonzero(np.repeat(held, sizes))
            place, distinct, sizes = place[held], distinct[held], sizes[held]
            left[own] = np.repeat(arrays["rest"][place], sizes)
            found = successors.find_ascending(keys[own] + np.repeat((place - distinct) * self.n_words, sizes))
            own, found = own[found >= 0], found[found >= 0]
            at[own], shares[own] = found + self.starts[number], self.steps[arrays["share"][found]]
        entry, share, rest = np.full(len(contexts), -1), np.zeros(len(contexts)), np.ones(len(contexts))
        entry[known], share[known], rest[known] = at[back], shares[back], left[back]
        unseen = following < 0
        entry[unseen], share[unseen] = -1, 0
        for context, over in self.split.items():
            rest[contexts == context] = over
        return entry, share, rest


class Model(Mapped):
    """The word level and the levels above it."""

    def __init__(self, folder: str, layouts: list[str], sizes: np.ndarray, total: int):
        self.folder, self.layouts, self.total = folder, layouts, total
        self.starts, self.n_words = np.concatenate([[0], np.cumsum(sizes)]), int(sizes.sum())
        self.levels: list[Level] = []

    @cached_property
    def shards(self) -> list[tuple[Monotone, np.ndarray]]:
        return [(Monotone(arrays), arrays["counts"]) for arrays in (map_arrays(self.folder, layout) for layout in self.layouts)]

    def find_words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (or -1) and training count of each word."""
        ids, counts = np.full(len(hashes), -1), np.zeros(len(hashes), dtype=np.int64)
        shard = word_shard(hashes, len(self.layouts))
        for number in np.unique(shard):
            own = np.flatnonzero(shard == number)
            sequence, known = self.shards[number]
            at = sequence.find(hashes[own])
            own, at = own[at >= 0], at[at >= 0]
            ids[own], counts[own] = at + self.starts[number], known[at]
        return ids, counts

    def walk(self, ids: np.ndarray, lengths: np.ndarray, end: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each level above the words, the contexts of all tokens and what ``Level.find`` gives."""
        first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        entries, before = ids, end
        for level in self.levels:
            contexts = self.contexts(entries, first, before)
            entries, share, rest = level.find(contexts, ids)
            before = -1
            yield contexts, entries, share, rest

    @staticmethod
    def contexts(entries: np.ndarray, first: np.ndarray, before: int) -> np.ndarray:
        """The entry that precedes each token; ``before`` for the first token of a text."""
        out = np.roll(entries, 1)
        out[first] = before
        return out


def word_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards of equal hash ranges."""
    return ((hashes >> 31) * shards) >> 32


def _write_words(folder: str, shards: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["shard"]):
            counts = group.column("n").to_numpy()
            arrays = Monotone.encode(group.column("hash").to_numpy()) | {"counts": counts.astype(np.min_scalar_type(int(counts.max())))}
            number = group.column("shard")[0].as_py()
            layout = write_arrays(folder, f"words-{number}-{TaskContext.get().taskAttemptId()}", arrays)
            yield pa.RecordBatch.from_pylist([{"shard": number, "layout": layout, "size": len(counts), "total": int(counts.sum())}])
    return write


LEVEL_ROW = pa.schema([
    ("shard", pa.int64()), ("layout", pa.string()), ("size", pa.int64()),
    ("heavy", pa.list_(pa.struct([("entry", pa.int64()), ("n", pa.int64())]))),
    ("given", pa.list_(pa.struct([("context", pa.int64()), ("share", pa.float64())])))])


def _merged(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of a shard in ascending order and their counts."""
    keys = np.concatenate([Monotone(_unpack(k.as_py())).values() for k in group.column("keys")])
    counts = np.concatenate([np.frombuffer(c.as_py(), dtype=np.uint32) for c in group.column("counts")])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    del order
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first, dtype=np.int64)


def _contexts(keys: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The contexts of ascending keys, where each one's keys begin, and how many it has."""
    contexts = keys // n_words
    first = np.flatnonzero(np.diff(contexts, prepend=-1))
    return contexts[first], first, np.diff(first, append=len(keys))


def _shares(keys: np.ndarray, counts: np.ndarray, n_words: int, totals: dict[int, int]) -> np.ndarray:
    """The discounted probability of each key after its context. ``totals`` has the counts of
    contexts that several shards hold."""
    contexts, first, sizes = _contexts(keys, n_words)
    sums = np.add.reduceat(counts, first)
    for context, total in totals.items():
        sums[contexts == context] = total
    return (counts - DISCOUNT) / np.repeat(sums, sizes)


def _write_level(folder: str, name: str, n_words: int, least: int, heavy: int, totals: dict[int, int], steps: np.ndarray):
    """Merge the counts of a shard and store the successors found at least ``least`` times."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["shard"]):
            keys, counts = _merged(group)
            shares = _shares(keys, counts, n_words, totals)
            kept = counts >= least
            keys, counts, code = keys[kept], counts[kept], (np.searchsorted(steps, shares[kept], side="right") - 1).astype(np.uint8)
            del shares, kept
            heads, first, sizes = _contexts(keys, n_words)
            given = np.add.reduceat(steps[code], first)
            arrays = {f"contexts.{k}": v for k, v in Monotone.encode(heads).items()}
            keys %= n_words
            keys += np.repeat(np.arange(0, len(heads) * n_words, n_words), sizes)
            arrays |= {f"successors.{k}": v for k, v in Monotone.encode(keys).items()}
            arrays |= {"share": code, "rest": 1 - given}
            number = group.column("shard")[0].as_py()
            large, split = np.flatnonzero(counts >= heavy), np.flatnonzero(np.isin(heads, list(totals)))
            yield pa.RecordBatch.from_pylist([{
                "shard": number, "layout": write_arrays(folder, f"{name}-{number}-{TaskContext.get().taskAttemptId()}", arrays), "size": len(keys),
                "heavy": [{"entry": int(i), "n": int(counts[i])} for i in large],
                "given": [{"context": int(heads[i]), "share": float(given[i])} for i in split]}], LEVEL_ROW)
    return write


def _pack(arrays: dict[str, np.ndarray]) -> bytes:
    return b"".join([arrays["size"].tobytes(), arrays["high"].tobytes(), arrays["low"].tobytes()])


def _unpack(data: bytes) -> dict[str, np.ndarray]:
    size = np.frombuffer(data, dtype=np.int64, count=3)
    n_high = -(-(int(size[1]) + int(size[2]) + 1) // 64)
    return {"size": size, "high": np.frombuffer(data, dtype=np.uint64, count=n_high, offset=24), "zeros": np.empty(0, dtype=np.int64),
            "low": np.frombuffer(data, dtype=np.uint64, offset=24 + 8 * n_high)}


def _bounds(contexts: int, n_words: int, shards: int, heavy: dict[int, int], shard_tokens: int) -> np.ndarray:
    """First keys of all shards but the first: equal ranges of contexts, and heavy contexts in several parts."""
    cuts = {contexts * i // shards * n_words for i in range(1, shards)}
    for context, count in heavy.items():
        parts = count // shard_tokens + 1
        cuts |= {context * n_words + n_words * i // parts for i in range(parts)} | {(context + 1) * n_words}
    return np.array(sorted(cuts - {0}), dtype=np.int64)


def train(docs: DataFrame, order: int = 3, text_col: str = "text", least: int = 1, shard_tokens: int = 2_000_000) -> Model:
    """Count and store all levels of a model of n-grams up to ``order`` words.

    Learns from every row; a NULL text is empty and only has its end token. All n-grams are stored;
    with a higher ``least``, longer ones found fewer times are left to the shorter context. A task merges about
    ``shard_tokens`` tokens at a time; contexts with more successors than that are divided.
    Raises OverflowError once distinct contexts times distinct words reach 2**63.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "ngrams")
    source = docs.select(text_col)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, codes, _ in tokens(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.bincount(codes))], ["hash", "n"])

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counted = stored(source.mapInArrow(count_words, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")), "words")
    size, total = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    shards = size // shard_tokens + 1
    shard = F.shiftright(F.shiftright("hash", 31) * shards, 32).alias("shard")
    written = (counted.select(shard, "hash", "n").repartition("shard").sortWithinPartitions("shard", "hash")
               .mapInArrow(_write_words(folder, shards), "shard long, layout string, size long, total long").collect())
    by_shard = {row["shard"]: row for row in written}
    if not by_shard:
        return Model(folder, [], np.zeros(1, dtype=np.int64), 0)
    if len(by_shard) < shards:
        raise RuntimeError("a shard of the word level is missing")
    model = Model(folder, [by_shard[i]["layout"] for i in range(shards)], np.array([by_shard[i]["size"] for i in range(shards)]), total)

    shards, shares = total // shard_tokens + 1, steps(total)
    frequent = counted.where(F.col("n") > shard_tokens // 2).select("hash", "n").toArrow()  # at most 2 * shards words
    heavy = dict(zip(model.find_words(frequent.column("hash").to_numpy())[0].tolist(), frequent.column("n").to_pylist(), strict=True))
    contexts = model.n_words
    for number in range(2, order + 1):
        if contexts * model.n_words >= 2**63:
            raise OverflowError(f"too many contexts for n-grams of {number} words; use a lower order or a higher least count")
        bounds = _bounds(contexts, model.n_words, shards, heavy, shard_tokens)
        schema = "shard long, layout string, size long, heavy array<struct<entry: long, n: long>>, given array<struct<context: long, share: double>>"
        rows = (source.mapInArrow(_count_level(spark.sparkContext.broadcast(model), bounds), "shard long, keys binary, counts binary")
                .repartition(len(bounds) + 1, "shard").sortWithinPartitions("shard")
                .mapInArrow(_write_level(folder, f"level-{number}", model.n_words, least, shard_tokens // 2, heavy, shares), schema).collect())
        if not rows:
            break
        by_shard = {row["shard"]: row for row in rows}
        numbers = sorted(by_shard)
        sizes = np.array([by_shard[i]["size"] for i in numbers])
        split: dict[int, float] = {}
        for row in rows:
            for context, share in row["given"]:
                split[context] = split.get(context, 1.0) - share
        # Ranges without any key join the shard before them.
        kept_bounds = np.array([bounds[i - 1] for i in numbers[1:]], dtype=np.int64)
        level = Level(folder, [by_shard[i]["layout"] for i in numbers], kept_bounds, sizes, split, model.n_words, shares)
        heavy = {int(level.starts[at]) + entry: n for at, i in enumerate(numbers) for entry, n in by_shard[i]["heavy"]}
        model.levels.append(level)
        contexts = int(sizes.sum())
        if not contexts:
            break
    return model


def _count_level(shared, bounds: np.ndarray):
    """Per slice of texts and shard, the keys of the next level and their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        end = int(model.find_words(np.array([END]))[0][0])
        for batch in batches:
            for hashes, codes, lengths in tokens(batch.column(0)):
                ids = model.find_words(hashes)[0][codes]
                entries, before = ids, end
                for _, entries, _, _ in model.walk(ids, lengths, end):
                    before = -1
                contexts = model.contexts(entries, np.concatenate([[0], np.cumsum(lengths)[:-1]]), before)
                known = contexts >= 0
                keys, counts = np.unique(contexts[known] * model.n_words + ids[known], return_counts=True)
                cuts = np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])
                parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _, _ in parts], pa.int64()), pa.array([_pack(Monotone.encode(keys[a:b])) for _, a, b in parts], pa.binary()),
                     pa.array([counts[a:b].astype(np.uint32).tobytes() for _, a, b in parts], pa.binary())], ["shard", "keys", "counts"])
    return count


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (words alone) and ``score`` of each text.

    Scores are log10 probabilities of all words and the end token. A NULL text is empty. Columns
    named like a result are replaced.
    """
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept, shared = docs.drop(*names), docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        end = int(model.find_words(np.array([END]))[0][0]) if model.total else -1
        for batch in batches:
            found: list[list[np.ndarray]] = [[np.empty(0)] for _ in names]
            for hashes, codes, lengths in tokens(batch.column(text_col)):
                ids, counts = model.find_words(hashes) if model.total else (np.full(len(hashes), -1), np.zeros(len(hashes)))
                base = (counts + SMOOTHING) / (model.total + SMOOTHING * (model.n_words + 1))
                chance, ids = base[codes], ids[codes]
                for _, _, share, rest in model.walk(ids, lengths, end):
                    chance = share + rest * chance
                first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
                for column, values in zip(found, (lengths, np.add.reduceat((ids >= 0).astype(np.int64), first), np.full(len(lengths), model.total),
                                                  np.add.reduceat(np.log10(base)[codes], first), np.add.reduceat(np.log10(chance), first)), strict=True):
                    column.append(values)
            columns = [np.concatenate(c) for c in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c.astype(np.int64)) for c in columns[:3]), *map(pa.array, columns[3:])],
                                             [*batch.schema.names, *names])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields),
                        "n_tokens long, n_known long, train_tokens long, base_score double, score double"])
    return kept.mapInArrow(rate, schema)

"""Exact Jaccard similarity join of documents on word shingles, and its components.

Two sets that reach the similarity share a shingle among the rarest fifth of each, so only
those are exchanged. Documents that share one meet in a group named after the least class
among them; groups that cover the same documents therefore coincide. A group first compares
small parity sketches, which bound from below how much two sets differ, and only texts with
a possible partner are brought together. There each document searches inverted lists for others with enough shingles in common (T-occurrence):
the short lists are merged, the long ones are only probed for candidates that the merge
left (DivideSkip). Documents already connected are not compared again, and a group reports
one link per merge of two components, never all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.components import components, split_groups
from starmart.llm.text import mix, runs, word_hashes
from starmart.session import work_dir

def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct 64-bit hashes of all runs of ``width`` words (a shorter text is one run)."""
    for hashes, counts in word_hashes(column):
        rolled = _runs_of(hashes, width)
        end = 0
        for count in counts.tolist():
            start, end = end, end + count
            yield np.unique(rolled[start:end - width + 1] if count >= width else _runs_of(hashes[start:end], count))


def _runs_of(hashes: np.ndarray, width: int) -> np.ndarray:
    if not width or len(hashes) < width:
        return np.empty(0, dtype=np.uint64)
    n = len(hashes) - width + 1
    out = np.full(n, width, dtype=np.uint64)
    for at in range(width):
        out = mix(out) + hashes[at:at + n]
    return mix(out)


def set_class(found: np.ndarray) -> int:
    """A signed 64-bit digest; documents with equal sets share it."""
    return xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63


def required(size: int, percent: int) -> int:
    """Least overlap of a set with any set that reaches the similarity."""
    return -(-size * percent // 100)


def sketch(found: np.ndarray) -> bytes:
    """Parity of the number of shingles in each of about 2n to 4n hash buckets.

    Each bucket whose parity differs between two sets holds a shingle that only one has.
    """
    buckets = 64 << max(0, (2 * len(found) - 1).bit_length() - 6)
    flags = np.bincount((found & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(flags.astype(bool), bitorder="little").tobytes()


def possible_partners(sketches: list[bytes], sizes: np.ndarray, side: np.ndarray, across: bool, percent: int) -> np.ndarray:
    """Which sets some other one may reach the similarity with, by their sketches alone."""
    lengths = np.array([len(s) for s in sketches])
    possible = np.zeros(len(sketches), dtype=bool)

    def compare(a: np.ndarray, b: np.ndarray, rows_a: np.ndarray, rows_b: np.ndarray) -> None:
        block = max(1, (1 << 21) // max(1, b.size))
        for start in range(0, len(a), block):
            rows = rows_a[start:start + block]
            differ = np.bitwise_count(a[start:start + block, None] ^ b).sum(axis=2, dtype=np.int64)
            near = differ * (100 + percent) <= (sizes[rows, None] + sizes[rows_b]) * (100 - percent)
            near &= (side[rows, None] != side[rows_b]) if across else (rows[:, None] != rows_b)
            possible[rows] |= near.any(axis=1)
            possible[rows_b] |= near.any(axis=0)

    for length in np.unique(lengths):  # similar sets have sketches of one length, or one twice the other
        rows, longer = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
        own = np.frombuffer(b"".join(sketches[i] for i in rows), dtype=np.uint64).reshape(len(rows), -1)
        compare(own, own, rows, rows)
        if len(longer):
            folded = np.frombuffer(b"".join(sketches[i] for i in longer), dtype=np.uint64).reshape(len(longer), 2, -1)
            compare(own, folded[:, 0] ^ folded[:, 1], rows, longer)
    return possible


def link_sets(sets: list[np.ndarray], side: np.ndarray, across: bool, percent: int,
              probe_cost: float = 0.05) -> list[tuple[int, int]]:
    """Links that connect all sets of a group which similar pairs connect.

    ``across`` compares only sets on different sides. ``probe_cost`` weighs a binary probe
    against a merge step when lists are divided into short and long ones.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, list_of, lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    postings = owners[np.argsort(list_of, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(lengths)])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    root, members = np.arange(len(sets)), {i: [i] for i in range(len(sets))}
    links = []
    for query in range(1, len(sets)):
        lists = list_of[bounds[query]:bounds[query + 1]]
        lists = lists[lengths[lists] > 1]
        least = required(int(sizes[query]), percent)
        if len(lists) < least:
            continue
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        n_long = min(least - 1, int(least / (probe_cost * math.log2(int(lengths[lists[-1]])) + 1)))
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
        ids, overlap = np.unique(np.concatenate([postings[starts[i]:starts[i + 1]] for i in short]), return_counts=True)
        keep = (ids < query) & (overlap >= least - n_long) & (root[ids] != root[query])
        if across:
            keep &= side[ids] != side[query]
        ids, overlap = ids[keep], overlap[keep]
        for left, i in zip(range(n_long, 0, -1), long, strict=True):
            if not len(ids):
                break
            postings_i = postings[starts[i]:starts[i + 1]]
            at = np.searchsorted(postings_i, ids)
            overlap = overlap + (postings_i[np.minimum(at, len(postings_i) - 1)] == ids)
            if left % 16 == 0:  # leave out those that cannot reach the overlap any more
                possible = overlap + left - 1 >= least
                ids, overlap = ids[possible], overlap[possible]
        for other in ids[100 * overlap >= percent * (sizes[ids] + sizes[query] - overlap)]:
            a, b = root[query], root[other]
            if a != b:
                links.append((query, int(other)))
                a, b = (a, b) if len(members[a]) >= len(members[b]) else (b, a)
                root[members[b]] = a
                members[a] += members.pop(b)
    return links


def _describe(docs: DataFrame, width: int, seen: int, id_col: str, text_col: str) -> DataFrame:
    """Per document its set's size and class; with the first row of each batch also the
    shingles found in at least ``seen`` of its documents, their counts and least classes."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), width))
            classes = np.array([set_class(s) for s in sets], dtype=np.int64)
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            everything = np.concatenate([*sets, np.empty(0, dtype=np.uint64)])
            ordered = np.sort(everything)
            common = np.unique(ordered[seen - 1:][ordered[seen - 1:] == ordered[:len(ordered) - seen + 1]])
            labels, counts = np.zeros(len(common), dtype=np.int64), np.zeros(len(common), dtype=np.int64)
            if len(common):
                at = np.minimum(np.searchsorted(common, everything), len(common) - 1)
                held = common[at] == everything
                at, label = at[held], np.repeat(classes, sizes)[held]
                order = np.lexsort((label, at))
                first = np.flatnonzero(np.diff(at[order], prepend=-1))
                labels, counts = label[order][first], np.bincount(at, minlength=len(common))
            first_only = lambda values: pa.array([values, *[None] * (len(sets) - 1)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(classes), pa.array([sketch(s) for s in sets], pa.binary()), first_only(common.view(np.int64)),
                 first_only(counts), first_only(labels)],
                [id_col, "n_shingles", "class", "sketch", "common", "counts", "labels"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        describe, f"`{id_col}` {id_type}, n_shingles long, class long, sketch binary, common array<long>, counts array<long>, labels array<long>")


def _rare_shingles(docs: DataFrame, width: int, percent: int, common: dict[str, np.ndarray], text_col: str) -> DataFrame:
    """The shingles by which each document is found: (shingle, class), or (group, class) for
    common shingles, whose group is known already."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for found in shingle_sets(batch.column(0), width):
                if not len(found):
                    continue
                length = len(found) - required(len(found), percent) + 1
                at = np.searchsorted(known["common"], found)
                is_common = np.append(known["common"], np.uint64(0))[at] == found if len(known["common"]) else np.zeros(len(found), bool)
                rare = found[~is_common][:length].view(np.int64)
                at = at[is_common]
                groups = np.unique(known["labels"][at[np.argsort(known["counts"][at], kind="stable")][:length - len(rare)]])
                out.append((np.concatenate([rare, groups]), np.repeat([False, True], [len(rare), len(groups)]),
                            np.full(len(rare) + len(groups), set_class(found))))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)],
                                                 ["key", "is_group", "class"])

    return docs.select(text_col).mapInArrow(emit, "key long, is_group boolean, class long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                    max_common: int = 100_000, group_limit: int = 3_000_000,
                    filter_bits: int = 1 << 22) -> DataFrame:
    """Component of every document under links of Jaccard similarity >= ``percent`` / 100.

    Sets hold the distinct runs of ``width`` words (a shorter text is one run). Returns
    ``id_col``, ``n_shingles`` and ``component_id`` (least id that links reach, itself
    included), one row per input row. Texts that are NULL or without words link with nothing.
    Rows with a NULL id have no component. Ids must be whole numbers; rows that repeat an id
    with another text count as documents of their own.

    ``max_common`` bounds the table of the most frequent shingles that tasks hold; it only
    moves work, not results. ``group_limit`` is the number of shingles that one task compares, and
    ``filter_bits`` the size of the bitmap that keeps texts without a possible partner out of
    the exchange (it lets more through as it fills, never fewer).
    Sets are told apart by 64-bit digests.
    """
    spark = docs.sparkSession
    root = work_dir(spark, "jaccard")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    described = stored(_describe(docs, width, 4, id_col, text_col), "described")
    real = described.where(F.col(id_col).isNotNull() & (F.col("n_shingles") > 0))
    classes = stored(real.groupBy("class").agg(F.min(id_col).alias("first_id"), F.max("n_shingles").alias("size"),
                                                 F.max("sketch").alias("sketch")), "classes")

    top = (described.where(F.size("common") > 0)
           .select(F.explode(F.arrays_zip("common", "counts", "labels")).alias("s"))
           .groupBy(F.col("s.common").alias("common")).agg(F.sum("s.counts").alias("counts"), F.min("s.labels").alias("labels"))
           .orderBy(F.desc("counts"), "common").limit(max_common).toArrow())
    common = {name: top.column(name).to_numpy() for name in ("common", "counts", "labels")}
    common["common"] = common["common"].view(np.uint64)
    order = np.argsort(common["common"])
    common = {name: values[order] for name, values in common.items()}

    keys = _rare_shingles(docs.where(F.col(id_col).isNotNull()), width, percent, common, text_col)
    # Rows that name their group already need no search for it and are spread out.
    same = Window.partitionBy("key", "is_group", F.when(F.col("is_group"), F.col("class")))
    grouped = (keys.select("key", "is_group", "class", F.min("class").over(same).alias("least"), F.max("class").over(same).alias("most"))
               .where("is_group or least < most").select(F.when(F.col("is_group"), F.col("key")).otherwise(F.col("least")).alias("group"), "class")
               .distinct())
    task = ["group", "part_a", "part_b"]

    def tasks(members: DataFrame) -> DataFrame:
        return split_groups(members, ["group"], "class", "size", group_limit)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, task):
            if group.num_rows > 1:
                possible = possible_partners(group.column("sketch").to_pylist(), group.column("size").to_numpy(), group.column("part").to_numpy(),
                                             group.column("part_a")[0].as_py() != group.column("part_b")[0].as_py(), percent)
                yield from group.select(["group", "class", "size", "first_id"]).filter(pa.array(possible)).to_batches()

    id_type = docs.schema[id_col].dataType.simpleString()
    sifted = (tasks(stored(grouped.join(classes, "class"), "members")).select(*task, "part", "class", "size", "first_id", "sketch")
              .repartition(*task).sortWithinPartitions(*task)
              .mapInArrow(sift, f"group long, class long, size long, first_id {id_type}").distinct())
    members = stored(sifted, "sifted").withColumnRenamed("first_id", "_first")

    # Most documents have no partner. A bitmap of fixed size keeps their texts out of the exchange.
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(filter_bits)).cast("int")
    wanted = np.zeros(filter_bits, dtype=bool)
    wanted[members.select(place("_first").alias("at")).distinct().toArrow().column("at").to_numpy()] = True
    marked = spark.sparkContext.broadcast(np.packbits(wanted))

    def keep_wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(marked.value).astype(bool)
        for batch in batches:
            yield batch.filter(pa.array(bits[batch.column("at").to_numpy()]))

    candidates = (docs.where(F.col(id_col).isNotNull())
                  .select(F.col(id_col).alias("_first"), F.coalesce(text_col, F.lit("")).alias("text"), place(id_col).alias("at"))
                  .mapInArrow(keep_wanted, f"_first {id_type}, text string, at int"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, task):
            sets: dict[int, tuple[np.ndarray, int]] = {}
            for found, own, part in zip(shingle_sets(group.column("text").combine_chunks(), width), group.column("class").to_pylist(),
                                       group.column("part").to_pylist(), strict=True):
                if own not in sets and set_class(found) == own:
                    sets[own] = found, part
            if len(sets) > 1:
                ids, part_a, part_b = list(sets), group.column("part_a")[0].as_py(), group.column("part_b")[0].as_py()
                found = link_sets([s for s, _ in sets.values()], np.array([p for _, p in sets.values()]), part_a != part_b, percent)
                yield pa.RecordBatch.from_arrays([pa.array([ids[a] for a, _ in found], pa.int64()),
                                                  pa.array([ids[b] for _, b in found], pa.int64())], ["a", "b"])

    links = (candidates.join(tasks(members), "_first")
             .select(*task, "part", "class", "text").repartition(*task).sortWithinPartitions(*task)
             .mapInArrow(link, "a long, b long"))
    roots = components(links)
    joined = roots.join(classes, roots["item"] == classes["class"])
    least = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = joined.select("class", "root").join(least, "root").select("class", "component_id")
    named = stored(classes.join(linked, "class", "left").select("class", F.coalesce("component_id", "first_id").alias("component_id")), "named")
    out = described.select(id_col, "n_shingles", F.when(F.col(id_col).isNotNull() & (F.col("n_shingles") > 0), F.col("class")).alias("class"))
    return out.join(named, "class", "left").select(id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id"))

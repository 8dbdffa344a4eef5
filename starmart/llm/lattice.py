"""Near-duplicate vectors by lattice hashing, verified by exact cosine.

Each table projects the unit vectors to two random 8-dimensional spaces and decodes both
projections to their nearest E8 lattice points, which name the vector's cell. A vector also
probes the neighbouring cells next nearest to it. Vectors that reach a cell meet in a group
named after the least vector at home there, so the many cells of one cluster give a few
groups; in each, cosines are computed once for every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import components, split_groups
from starmart.llm.text import runs
from starmart.session import work_dir


def _neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: two of eight coordinates +-1, or all +-1/2 with an even number of minuses."""
    ones = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            ones.append([a if k == i else b if k == j else 0 for k in range(8)])
    halves = [signs for signs in product((0.5, -0.5), repeat=8) if signs.count(-0.5) % 2 == 0]
    return np.array([*ones, *halves], dtype=np.float64)


NEIGHBOURS = _neighbours()


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest whole-number points with an even sum."""
    out = np.rint(points)
    error = points - out
    worst = np.abs(error).argmax(axis=1)
    odd = np.flatnonzero(out.sum(axis=1) % 2)
    step = np.where(error[odd, worst[odd]] >= 0, 1.0, -1.0)
    out[odd, worst[odd]] += step
    return out


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row of eight coordinates."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def cells(unit: np.ndarray, table: int, scale: float, probes: int, seed: int) -> np.ndarray:
    """Cell keys of each unit vector in one table: its own first, then neighbouring ones."""
    rng = np.random.default_rng([seed, table])
    size = max(unit.shape[1], 16)
    basis = np.linalg.qr(rng.standard_normal((size, 16)))[0][:unit.shape[1]]
    projected = unit @ basis * (scale * np.sqrt(size / 64))
    halves = [projected[:, :8], projected[:, 8:]]
    home = [nearest_lattice_point(h) for h in halves]
    found = [np.hstack(home)]
    for which in (0, 1):
        gain = (halves[which] - home[which]) @ NEIGHBOURS.T
        for near in np.argsort(-gain, axis=1)[:, :probes].T:
            moved = [*home]
            moved[which] = home[which] + NEIGHBOURS[near]
            found.append(np.hstack(moved))
    keys = np.stack(found, axis=1) * 2  # halves become whole numbers
    packed = np.ascontiguousarray(keys.astype(np.int16)).reshape(len(unit), len(found), 16)
    return np.array([[xxhash.xxh3_64_intdigest(cell.tobytes(), seed=table) - 2**63 for cell in row] for row in packed],
                    dtype=np.int64).reshape(len(unit), len(found))


def _units(column: pa.Array) -> np.ndarray:
    """The vectors as unit rows in double precision."""
    rows = np.array(column.to_pylist(), dtype=np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(group: pa.Table, least: float) -> pa.RecordBatch | None:
    """Link counts and connecting links of a group: (a, b, links of a)."""
    units, ids = _units(group.column("vector")), group.column("item").to_numpy()
    copies, part = group.column("copies").to_numpy(), group.column("part").to_numpy()
    name, groups = group.column("group")[0].as_py(), group.column("groups").to_pylist()
    earlier = {g: i for i, g in enumerate(sorted({g for own in groups for g in own if g < name}))}
    shared = np.zeros((len(ids), len(earlier)), dtype=np.float32)
    for row, own in enumerate(groups):
        shared[row, [earlier[g] for g in own if g < name]] = 1
    counts, parent, links = np.zeros(len(ids), dtype=np.int64), list(range(len(ids))), []
    across = group.column("part_a")[0].as_py() != group.column("part_b")[0].as_py()

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for start in range(0, len(ids), 512):
        rows = slice(start, start + 512)
        linked = units[rows] @ units.T >= least
        linked &= shared[rows] @ shared.T == 0  # pairs of an earlier group are counted there
        linked[np.arange(linked.shape[0]), np.arange(start, start + linked.shape[0])] = False
        if across:
            linked &= part[rows, None] != part
        counts[rows] += linked @ copies
        for row in np.flatnonzero(linked.any(axis=1)):
            for other in np.flatnonzero(linked[row]):
                a, b = top(start + row), top(other)
                if a != b:
                    parent[a] = b
                    links.append((start + row, other))
    counted = np.flatnonzero(counts)
    if not len(counted):
        return None
    a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([ids[counted], ids[a]])), pa.array(np.concatenate([ids[counted], ids[b]])),
         pa.array(np.concatenate([counts[counted], np.zeros(len(a), dtype=np.int64)]))], ["a", "b", "links"])


def near_vectors(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", tables: int = 8, probes: int = 2, scale: float = 3.5, seed: int = 7,
                 group_limit: int = 4_000) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``least``.

    Returns per row ``id_col``, ``n_links`` (other vectors linked directly), ``component_id``
    (least id that links reach, itself included) and ``kept`` (it is that least one). Vectors
    that are NULL, empty, zero or hold NULL or non-finite components, and those with a NULL
    label, link with nothing. All vectors must have one length; ids must be whole numbers.
    Equal vectors are compared once and counted as often as they occur.

    More ``tables`` or ``probes`` find more of the pairs near the threshold; a larger ``scale``
    makes cells smaller, for larger collections. ``group_limit`` vectors are compared in a task.
    """
    spark = vectors.sparkSession
    root = work_dir(spark, "lattice")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    value = F.col(vector_col)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(value, lambda x: x != 0) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull(), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), value.alias("vector")).where(usable)
    distinct = stored(rows.groupBy("label", "vector").agg(F.min("id").cast("long").alias("item"), F.count(F.lit(1)).alias("copies")), "distinct")

    def find_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units, items = _units(batch.column("vector")), batch.column("item").to_numpy()
                for table in range(tables):
                    keys = cells(units, table, scale, probes, seed)
                    home = np.tile(np.arange(keys.shape[1]) == 0, len(keys))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("label").take(pa.array(np.repeat(np.arange(len(items)), keys.shape[1]))),
                         pa.array(keys.ravel()), pa.array(np.repeat(items, keys.shape[1])), pa.array(home)],
                        ["label", "cell", "item", "home"])

    label_type = distinct.schema["label"].dataType.simpleString()
    visits = stored(distinct.select("label", "vector", "item")
                    .mapInArrow(find_cells, f"label {label_type}, cell long, item long, home boolean"), "visits")
    # The least item at home names the cell's group; cells that no second item reaches need none.
    homes = (visits.groupBy("label", "cell")
             .agg(F.min(F.when(F.col("home"), F.col("item"))).alias("group"), F.min("item").alias("low"), F.max("item").alias("high"))
             .where("group is not null and low < high").select("label", "cell", "group"))
    members = stored(visits.join(homes, ["label", "cell"]).select("group", "item").distinct(), "members")
    payload = (members.groupBy("item").agg(F.collect_set("group").alias("groups"))
               .join(distinct.select("item", "vector", "copies"), "item"))
    tasks = split_groups(members.withColumn("one", F.lit(1)), ["group"], "item", "one", group_limit)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["group", "part_a", "part_b"]):
            if group.num_rows > 1 and (found := _compare(group, least)) is not None:
                yield found

    task = ["group", "part_a", "part_b"]
    found = stored(tasks.join(payload, "item").select(*task, "part", "item", "copies", "groups", "vector")
                   .repartition(*task).sortWithinPartitions(*task).mapInArrow(compare, "a long, b long, links long"), "links")
    counts = found.groupBy(F.col("a").alias("item")).agg(F.sum("links").alias("links"))
    reached = components(found.select("a", "b"))
    least_id = reached.groupBy("root").agg(F.min("item").alias("component"))
    named = reached.join(least_id, "root").select("item", "component")
    results = stored(distinct.join(counts, "item", "left").join(named, "item", "left")
                     .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                             F.coalesce("component", "item").alias("component")), "results")
    own = vectors.select(F.col(id_col), F.col(label_col).alias("label"), F.when(usable, value).alias("vector"))
    component = F.coalesce("component", F.col(id_col).cast("long"))
    return own.join(results, ["label", "vector"], "left").select(
        id_col, F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col(id_col), F.lit(True)).alias("kept"))

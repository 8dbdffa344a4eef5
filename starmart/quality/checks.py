"""Table checks: non-empty gate, key uniqueness, spec conformance, idempotent
replays, references between fact and dimensions, and reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import row_digest
from starmart.operators.ordering import union_all
from starmart.spec import TableSpec


class QualityError(ValueError):
    """A quality gate failed."""


def check_nonempty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its row count and whether it is above zero."""
    parts = [t.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", (F.col("row_count") > 0).alias("passed"))
        for name, t in tables.items()]
    return union_all(*parts)


def assert_nonempty(report: DataFrame, order: Sequence[str]) -> None:
    """Raise naming the first table (in ``order``) whose report row failed."""
    failed = {r["table_name"] for r in report.where(~F.col("passed")).select("table_name").collect()}
    for name in order:
        if name in failed:
            raise QualityError(f"data quality check failed: table {name} is empty")


def check_primary_key(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows with a non-null key, rows with a null key part, and the number of
    distinct non-null keys held by more than one row."""
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", has_null)
    return per_key.agg(
        F.coalesce(F.sum(F.when(~F.col("_null"), F.col("_n"))), F.lit(0)).cast("long").alias("key_rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(~F.col("_null") & (F.col("_n") > 1)).alias("duplicate_keys"),
    ).select(F.lit(name).alias("table_name"), "*").withColumn(
        "passed", (F.col("null_keys") == 0) & (F.col("duplicate_keys") == 0))


def check_contract(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Per declared column: expected and actual type, NULLs in a required column and
    values over the length limit. One aggregation over the table."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = []
    for f in spec.schema.fields:
        present = f.name in actual
        c = F.col(f.name)
        nulls = F.count_if(c.isNull()) if present and f.name in spec.not_null else F.lit(0).cast("long")
        limit = spec.max_length.get(f.name)
        longer = F.count_if(F.length(c) > limit) if present and limit else F.lit(0).cast("long")
        aggs += [nulls.alias(f"n_{f.name}"), longer.alias(f"l_{f.name}")]
    counts = df.agg(*aggs)
    rows = []
    for f in spec.schema.fields:
        expected = f.dataType.simpleString()
        got = actual.get(f.name)
        rows.append(counts.select(
            F.lit(spec.name).alias("table_name"), F.lit(f.name).alias("column_name"),
            F.lit(expected).alias("expected_type"), F.lit(got).cast("string").alias("actual_type"),
            F.lit(got == expected).alias("type_ok"),
            F.col(f"n_{f.name}").cast("long").alias("null_violations"),
            F.col(f"l_{f.name}").cast("long").alias("length_violations"),
        ))
    out = union_all(*rows)
    return out.withColumn("passed", F.col("type_ok") & (F.col("null_violations") == 0)
                          & (F.col("length_violations") == 0))


def check_idempotent(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    """Rows added and removed by a replay, counted with multiplicity.

    Rows of ``before`` count -1 and rows of ``after`` +1; one grouped sum over all
    columns gives, per distinct row, how many copies appeared or vanished.
    """
    cols = before.columns
    signed = before.select(*cols, F.lit(-1).alias("_sign")).unionByName(
        after.select(*cols, F.lit(1).alias("_sign")))
    per_row = signed.groupBy(*cols).agg(F.sum("_sign").alias("_d"))
    totals = per_row.agg(
        F.coalesce(F.sum(F.when(F.col("_d") > 0, F.col("_d"))), F.lit(0)).cast("long").alias("rows_added"),
        F.coalesce(F.sum(F.when(F.col("_d") < 0, -F.col("_d"))), F.lit(0)).cast("long").alias("rows_removed"),
    )
    return totals.select(F.lit(name).alias("table_name"), "rows_added", "rows_removed",
                         ((F.col("rows_added") == 0) & (F.col("rows_removed") == 0)).alias("passed"))


def check_references(fact: DataFrame, fact_key: str, dims: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Each distinct fact key beside its match in every dimension; NULL marks an orphan."""
    out = fact.select(fact_key).where(F.col(fact_key).isNotNull()).distinct()
    for alias, (dim, dkey) in dims.items():
        keys = dim.select(F.col(dkey).alias(alias)).where(F.col(alias).isNotNull()).distinct()
        out = out.join(keys, out[fact_key] == keys[alias], "left")
    return out


def reconcile(source: DataFrame, model: DataFrame, keys: Sequence[str], measure: str,
              model_measure: str) -> DataFrame:
    """Per key: source row count and plain mean beside the model's value, and their difference."""
    raw = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("raw_rows"), F.avg(measure).alias("raw_mean"))
    joined = model.select(*keys, F.col(model_measure).alias("model_mean")).join(raw, list(keys), "left")
    return joined.select(*keys, F.coalesce(F.col("raw_rows"), F.lit(0)).alias("raw_rows"), "raw_mean",
                         "model_mean", (F.col("model_mean") - F.col("raw_mean")).alias("difference"))


def check_duplicates(df: DataFrame, name: str) -> DataFrame:
    """Row count against exact distinct row count (NULLs equal to NULLs).

    One grouping over digests of the rows, whose size does not depend on the rows' width; copies collapse in each
    map task before the exchange.
    """
    groups = df.select(*row_digest(df.columns)).groupBy("_digest1", "_digest2").agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(name).alias("table_name"), "row_count", "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"))


def count_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows that break each rule of ``spec``: 'null', 'length' (bytes) and 'range' (32 bits).

    Kept rules are listed with 0. NULL breaks only 'null'. Column types that differ from the
    declared ones raise an error.
    """
    types, declared = dict(df.dtypes), {f.name: f.dataType.simpleString() for f in spec.schema.fields}
    if types != declared:
        raise QualityError(f"columns of {spec.name} are {types}, declared are {declared}")
    rules = [*((c, "null", F.col(c).isNull()) for c in spec.not_null),
             *((c, "length", F.octet_length(c) > n) for c, n in spec.max_length.items()),
             *((c, "range", ~F.col(c).between(-2**31, 2**31 - 1)) for c in spec.int_range)]
    counts = df.agg(*[F.count_if(broken).alias(f"_{i}") for i, (_, _, broken) in enumerate(rules)])
    rows = F.explode(F.array(*[F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"_{i}").alias("violations"))
                               for i, (column, rule, _) in enumerate(rules)]))
    return counts.select(rows.alias("r")).select(F.lit(spec.name).alias("table_name"), "r.*")

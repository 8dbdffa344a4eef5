"""Readers for the raw file layouts.

Every reader takes a declared schema: inference would scan the data an extra
time and guess types differently from file to file.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sinks.files import NULL_TEXT

# Tokens that mark a missing value in delimited text by default. Sources that use
# others (such as "NA") pass their own; "NA" is also a continent code.
NULL_TOKENS = ("",)


def snake_case(name: str) -> str:
    """Header text as a column name: 'Median Age' and 'Foreign-born' give
    'median_age' and 'foreign_born'."""
    return "_".join("".join(ch if ch.isalnum() else " " for ch in name).lower().split())


def relative_path(parts: int) -> Column:
    """The last ``parts`` components of the file a row came from."""
    return F.substring_index(F.col("_metadata.file_path"), "/", -parts)


def read_json_tree(spark: SparkSession, root: str, schema: T.StructType,
                   path_column: str | None = None, path_parts: int = 1) -> DataFrame:
    """Every ``*.json`` file below ``root``, at any depth, as JSON lines.

    With ``path_column`` the file's last ``path_parts`` path components are kept,
    so later steps can order rows by the file that delivered them.
    """
    fields = [f for f in schema.fields if f.name != path_column]
    df = (spark.read.schema(T.StructType(fields))
          .option("recursiveFileLookup", "true")
          .option("pathGlobFilter", "*.json")
          .json(root))
    if path_column:
        df = df.withColumn(path_column, relative_path(path_parts))
    return df


def read_json_glob(spark: SparkSession, pattern: str, schema: T.StructType | None = None) -> DataFrame:
    """A fixed-depth wildcard scan such as ``song_data/*/*/*/*.json``."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(pattern)


def text_schema(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def cast_fields(df: DataFrame, targets: T.StructType, source_names: Mapping[str, str] | None = None) -> DataFrame:
    """Cast each (text) field to its target type by exact field name; values that do
    not parse become NULL instead of failing the load."""
    source_names = dict(source_names or {})
    return df.select(*[
        F.col(source_names.get(f.name, f.name)).try_cast(f.dataType).alias(f.name) for f in targets.fields
    ])


def read_json_mapped(spark: SparkSession, path: str | list[str], targets: T.StructType,
                     source_names: Mapping[str, str] | None = None,
                     json_paths: Sequence[str] | None = None, extra: Sequence[Column] = ()) -> DataFrame:
    """Load JSON into typed columns.

    By name (``auto``): each target column reads the field of the same name (or
    the name given in ``source_names``), as text, then casts. With
    ``json_paths`` the i-th target column reads the i-th JSONPath instead, and the
    columns ``extra``, such as one made from the file's name, are placed before them.
    """
    if json_paths is not None:
        raw = spark.read.text(path)
        fields = [re.fullmatch(r"\$\.(\w+)", p) for p in json_paths]
        if all(fields):  # fields of the record itself are read in one pass over it
            texts = [f"_{i}" for i in range(len(fields))]
            found = raw.select("value", *extra)
            found = found.select(*found.columns[1:], F.json_tuple("value", *[f[1] for f in fields]).alias(*texts))
            return found.select(*found.columns[:len(extra)], *[
                F.col(t).try_cast(f.dataType).alias(f.name) for t, f in zip(texts, targets.fields, strict=True)])
        return raw.select(*extra, *[
            F.get_json_object("value", p).try_cast(f.dataType).alias(f.name)
            for f, p in zip(targets.fields, json_paths, strict=True)
        ])
    source_names = dict(source_names or {})
    names = [source_names.get(f.name, f.name) for f in targets.fields]
    raw = spark.read.schema(text_schema(dict.fromkeys(names))).option("recursiveFileLookup", "true").json(path)
    return cast_fields(raw, targets, source_names)


def render_run_path(template: str, run_date) -> str:
    """Fill a path template from a run date, e.g.
    ``log_data/{year}/{month:02d}/{date}-events.json``."""
    return template.format(year=run_date.year, month=run_date.month, day=run_date.day,
                           date=run_date.isoformat())


def read_run_slice(spark: SparkSession, root: str, template: str, run_date, schema: T.StructType,
                   path_column: str | None = None) -> DataFrame:
    """Read only the file (or folder) that ``template`` names for ``run_date`` below
    ``root``, as JSON lines with ``schema``; with ``path_column`` the rendered
    relative path is kept on every row."""
    relative = render_run_path(template, run_date)
    fields = [f for f in schema.fields if f.name != path_column]
    df = spark.read.schema(T.StructType(fields)).json(f"{root.rstrip('/')}/{relative}")
    return df.withColumn(path_column, F.lit(relative)) if path_column else df


def read_csv_text(spark: SparkSession, path: str, sep: str = ",", names: Sequence[str] | None = None,
                  null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Header CSV with every column as text; null tokens become NULL. Fields may hold
    line breaks, so a file is read by one task: large sources should come in many files."""
    reader = spark.read.option("header", True).option("sep", sep).option("escape", '"') \
        .option("multiLine", True)
    if names is not None:
        reader = reader.schema(text_schema(names)).option("enforceSchema", False)
    df = reader.csv(path)
    tokens = list(null_tokens)
    return df.select(*[F.when(F.col(f"`{c}`").isin(tokens), None).otherwise(F.col(f"`{c}`")).alias(c)
                       for c in df.columns])


def read_csv_dir(spark: SparkSession, root: str, path_column: str | None = None, path_parts: int = 1) -> DataFrame:
    """All CSV files of a folder tree as text columns, each file with the same header line.

    Fields may hold line breaks, so a file is read by one task. ``path_column`` keeps the
    file's last ``path_parts`` path components, as in ``read_json_tree``.
    """
    df = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
          .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").csv(root))
    return df.withColumn(path_column, relative_path(path_parts)) if path_column else df


def read_written_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool,
                     mode: str = "FAILFAST") -> DataFrame:
    """The rows that ``starmart.sinks.files.write_csv`` stored, unchanged."""
    return (spark.read.schema(schema).option("header", header).option("escape", '"').option("multiLine", True)
            .option("lineSep", "\n").option("nullValue", NULL_TEXT).option("mode", mode).csv(path))


def read_parquet(spark: SparkSession, *paths: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def stage_csv(spark: SparkSession, path: str, schema: T.StructType, id_column: str | None = None) -> DataFrame:
    """Headerless CSV loaded by position into typed columns; a malformed row fails the load.

    With ``id_column`` the schema's first field is an id that the file lacks;
    it is numbered from 0 afterwards (see ``starmart.operators.ids``).
    """
    fields = [f for f in schema.fields if f.name != id_column]
    return read_written_csv(spark, path, T.StructType(fields), header=False)


def stage_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet loaded into a declared table by position, with casts."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(src).cast(f.dataType).alias(f.name)
                       for src, f in zip(df.columns, schema.fields, strict=True)])

"""Secrets in texts, found with a ledger of the contents that were scanned before.

A text is known by its SHA-256 address. The ledger holds a row per address and scan: the
rules (with their versions) that were applied, and what they found. A scan therefore reads
only texts that no earlier one saw, or that a new or changed rule has not seen yet, and each
distinct text once, whatever the number of its copies. Findings are joined back to every
place that holds the text. All work is done by DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPANS = "array<struct<start: int, end: int>>"
FOUND = "array<struct<rule: string, start: int, end: int>>"
LEDGER = f"address binary, rules array<string>, found {FOUND}"
BLOCK = 1000


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count when ``group`` of it has at least ``least`` characters.

    Matches are the leftmost ones that do not overlap; those that are too short are dropped
    afterwards. Raise ``version`` when the pattern changes.
    """

    name: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}/{self.version}"


# Values assigned to telling names, cloud access keys, and long runs of hexadecimal digits.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
)


def find_spans(text: Column, rule: Rule) -> Column:
    """Start and end, in code points, of the rule's matches in a text.

    The text between matches gives their places. Spans are gathered in blocks, so that texts
    with very many of them take linear time.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("match"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        counts = F.length(F.regexp_extract(part["match"], rule.pattern, rule.group)) >= rule.least
        full = F.size(state["block"]) >= BLOCK
        block = F.when(full, F.array().cast(SPANS)).otherwise(state["block"])
        return F.struct(
            end.alias("at"),
            F.when(full, F.array_append(state["done"], state["block"])).otherwise(state["done"]).alias("done"),
            F.when(counts, F.array_append(block, F.struct(start.alias("start"), end.alias("end")))).otherwise(block).alias("block"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("done"), F.array().cast(SPANS).alias("block"))
    spans = F.aggregate(parts, empty, add, lambda state: F.flatten(F.array_append(state["done"], state["block"])))
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(SPANS))


def _of_rule(spans: Column, rule: Rule) -> Column:
    return F.transform(spans, lambda span: F.struct(F.lit(rule.key).alias("rule"), span["start"].alias("start"), span["end"].alias("end")))


def address(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


class SecretLedger:
    """Scanned contents and their findings, stored under ``path``, which may hold an earlier ledger.

    A scan that fails leaves the ledger as it was and can be run again.
    """

    def __init__(self, spark: SparkSession, path: str, rules: tuple[Rule, ...] = RULES):
        self.spark, self.path, self.rules = spark, path, rules
        spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(LEDGER).parquet(self.path)

    def scan(self, versions: DataFrame, text_col: str = "text") -> None:
        """Apply each rule to the texts that it has not seen. NULL texts hold nothing."""
        blobs = (versions.where(F.col(text_col).isNotNull()).select(address(F.col(text_col)).alias("address"), F.col(text_col).alias("text"))
                 .groupBy("address").agg(F.first("text").alias("text")))
        seen = self.read().groupBy("address").agg(F.flatten(F.collect_list("rules")).alias("seen"))
        new = lambda rule: ~F.array_contains(F.coalesce("seen", F.array().cast("array<string>")), rule.key)
        unseen = blobs.join(seen, "address", "left").where(reduce(Column.__or__, map(new, self.rules)))
        found = [F.when(new(rule), _of_rule(find_spans(F.col("text"), rule), rule)).otherwise(F.array().cast(FOUND)) for rule in self.rules]
        applied = F.array_compact(F.array(*[F.when(new(rule), F.lit(rule.key)) for rule in self.rules]))
        unseen.select("address", applied.alias("rules"), F.concat(*found).alias("found")).write.mode("append").parquet(self.path)

    def findings(self, versions: DataFrame, text_col: str = "text", spread: int = 32) -> DataFrame:
        """All columns of ``versions`` but the text, and ``secrets``: the kind, start and end of each
        finding by start, then in the order of the rules.

        Covers the present version of each rule and texts that were scanned. A NULL or clean text has an empty list. A column
        named ``secrets`` is replaced. Rows with one text are dealt over ``spread`` tasks, however many they are.
        """
        order = F.create_map(*[F.lit(x) for i, rule in enumerate(self.rules) for x in (rule.key, i)])
        names = F.array(*[F.lit(rule.name) for rule in self.rules])
        found = self.read().select("address", F.explode("found").alias("one")).select(
            "address", F.struct("one.start", order[F.col("one.rule")].alias("rule"), "one.end").alias("one"))
        by_text = (found.where("one.rule IS NOT NULL").groupBy("address").agg(F.sort_array(F.collect_set("one")).alias("found"))
                   .select("*", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("salt")))
        kept = [F.col(f"`{c}`") for c in versions.columns if c not in (text_col, "secrets")]
        rows = versions.select(F.struct(*kept).alias("version"), address(F.col(text_col)).alias("address"))
        rows = rows.withColumn("salt", F.pmod(F.xxhash64("version"), F.lit(spread)).cast("int"))
        secrets = F.transform(F.coalesce("found", F.array()), lambda one: F.struct(
            F.get(names, one["rule"]).alias("kind"), one["start"].alias("start"), one["end"].alias("end")))
        return rows.join(by_text, ["address", "salt"], "left").select("version.*", secrets.alias("secrets"))

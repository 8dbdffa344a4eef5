"""Quantiles from stored sketches stay within 1% of their place, on made-up rows."""

import random
from bisect import bisect_left, bisect_right

from starmart.quality.quantiles import PROBABILITIES, ColumnQuantiles


def test_quantiles_over_several_loads(spark, scratch):
    rng = random.Random(9)
    rows = [(rng.choice([None, 5, rng.randint(-10**12, 10**12)]), rng.gauss(0, 1), None, "text") for _ in range(30_000)]
    summary = ColumnQuantiles(spark, f"{scratch}/quantiles")
    for load, part in enumerate([rows[20_000:], rows[:100], rows[100:20_000], rows[:1]]):
        frame = spark.createDataFrame(part, "whole long, real double, none int, other string")
        summary.add({"t": frame}, load if load < 3 else 1)
    summary.add({"t": spark.createDataFrame(rows[:100], "whole long, real double, none int, other string")}, 1)
    got = summary.read().orderBy("column_name", "probability").collect()
    assert [(r.column_name, r.probability) for r in got] == [(c, p) for c in ("none", "real", "whole") for p in PROBABILITIES]
    for row in got:
        values = sorted(v for v in (r[["whole", "real", "none"].index(row.column_name)] for r in rows) if v is not None)
        assert row.filled == len(values)
        if not values:
            assert row.value is None
            continue
        first, last = bisect_left(values, row.value) + 1, bisect_right(values, row.value)
        assert first <= last and first - 0.01 * len(values) <= row.probability * len(values) <= last + 0.01 * len(values)

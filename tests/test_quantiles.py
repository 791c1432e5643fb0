"""Exact quantiles against sorting the values in Python."""

import math
import random

from jobscope.operators.quantiles import exact_quantiles

FRACTIONS = (0.25, 0.5, 0.75, 0.01, 1.0)


def brute(values, p):
    s = sorted(values)
    return s[max(math.ceil(p * len(s)), 1) - 1]


def _data():
    rng = random.Random(11)
    return {
        "uniform": [rng.random() for _ in range(5000)],
        "ties": [float(rng.randint(0, 3)) for _ in range(4000)],
        "skewed": [rng.expovariate(1.0) ** 3 for _ in range(3000)] + [1e300, -1e300],
        "one": [42.0],
        "two": [2.0, 1.0],
        "constant": [7.0] * 2500,
    }


def test_matches_sorting(spark):
    data = _data()
    rows = [(g, x) for g, xs in data.items() for x in xs] + [("empty", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(7)
    got = {(r.g, r.i): r.q for r in exact_quantiles(df, "g", "x", FRACTIONS).collect()}
    for g, xs in data.items():
        for i, p in enumerate(FRACTIONS):
            assert got[(g, i)] == brute(xs, p), (g, p)
    assert not any(k[0] == "empty" for k in got)


def test_large_columns_with_ties(spark):
    n = 200_000
    cases = spark.range(n).selectExpr(
"inline(map_entries(map('four', double(id % 4), 'heavy', if(id % 10 = 0, double(id), 5.0D), 'distinct', double(id)))) as (g, x)"
    )
    got = {(r.g, r.i): r.q for r in exact_quantiles(cases, "g", "x", (0.25, 0.5, 0.75)).collect()}
    assert [got["four", i] for i in range(3)] == [0.0, 1.0, 2.0]
    assert [got["heavy", i] for i in range(3)] == [5.0, 5.0, 5.0]
    assert [got["distinct", i] for i in range(3)] == [n / 4 - 1, n / 2 - 1, n * 3 / 4 - 1]

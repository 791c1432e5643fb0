"""Hard-negative mining against a plain version.  All vectors are made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from jobscope.llm import hard_negatives


def plain(rows, every):
    rows = [(i, lab, [math.floor(256 * x) for x in v]) for i, lab, v in rows if lab is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    out = set()
    for a in rows:
        if a[0] % every:
            continue
        ranked = sorted(((-score(a, b), b[0], b[1]) for b in rows if b[0] != a[0]))
        for p, positive, _ in [r for r in ranked if r[2] == a[1]][:5]:
            fits = [r for r in ranked if r[2] != a[1] and 50 * -p <= 100 * -r[0] <= 95 * -p]
            out |= {(a[0], positive, rank, r[1], -p, -r[0]) for rank, r in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("coarse", [False, True])
def test_equals_a_plain_version(spark, monkeypatch, coarse):
    # Several blocks of rows and anchors; coarse vectors give many ties and scores of 0.
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 90)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 20)
    rng = random.Random(coarse)
    value = (lambda: rng.choice([-1.0, 0.0, 0.5])) if coarse else (lambda: rng.gauss(0, 1))
    rows = [(i - 50, rng.randrange(4), [value() for _ in range(6)]) for i in range(400)]
    rows += [(1000, None, [1.0] * 6), (1005, 1, None), (1010, 2, [None, *[1.0] * 5]), (1015, 3, [math.nan] * 6), (1020, 3, [math.inf] * 6), (1025, 9, [0.0] * 6)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, label int, embedding array<double>, id string")
    found = hard_negatives.mine_hard_negatives(table, F.col("id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(plain(rows, 5))


def test_empty_and_repeated_rows(spark):
    schema = "vec_id bigint, label int, embedding array<double>"
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    rows = [(1, 0, [2.0]), (1, 0, [2.0]), (2, 0, [2.0]), (3, 1, [1.5]), (3, 1, [1.5])]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, schema), F.col("id") == 1)
    assert sorted((r.positive_id, r.rank, r.negative_id) for r in found.collect()) == [(2, 1, 3), (2, 2, 3)]


def test_packed_keys_sort_from_the_top():
    keys = [(-5, 3, False, 9), (-5, 3, True, -1), (-5, 3, True, 2), (-5, -7, False, 0), (4, 2**60, True, 1)]
    packed = [hard_negatives.pack_key(*k) for k in keys]
    assert sorted(packed) == packed and [hard_negatives.unpack_key(p) for p in packed] == keys

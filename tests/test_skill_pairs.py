"""Skill pair counts against a brute-force count, including postings longer
than one block of phrases."""

import re
from collections import Counter
from itertools import combinations

import pytest

from jobscope.operators.skills import skill_pair_counts


def brute_force(cells):
    pairs = Counter()
    for cell in cells:
        body = re.sub(r"[ \t\n\x0b\f\r]*,[ \t\n\x0b\f\r,]*\Z", "", cell)
        phrases = set(re.split(r"[ \t\n\x0b\f\r]*,[ \t\n\x0b\f\r]*", body)) if body else set()
        for a, b in combinations(sorted(phrases, key=lambda s: s.encode()), 2):
            pairs[(a, b)] += 1
    return pairs


@pytest.mark.parametrize("block", [256, 3, 1])
def test_pairs_match_brute_force(spark, block):
    long_list = ", ".join(f"s{i:02d}" for i in range(40)) + ", s01, S01"
    cells = ["a, b, c", "b, a", "a, a, b,", ",a", "x", "", "c,b,a, d ", long_list, "SQL, sql, Sql"]
    df = spark.createDataFrame([(c,) for c in cells], "Skills string")
    got = {(r.skill_a, r.skill_b): r.n for r in skill_pair_counts(df, block=block).collect()}
    assert got == dict(brute_force(cells))


@pytest.mark.parametrize("block", [256, 1])
def test_cells_without_pairs(spark, block):
    cells = [None, "", ",", " , ,", "a,", ",a", ",,a", "a,a", ", ", "b c"]
    df = spark.createDataFrame([(c,) for c in cells], "Skills string")
    got = [tuple(r) for r in skill_pair_counts(df, block=block).collect()]
    assert got == [("", "a", 2)]

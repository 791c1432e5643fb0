"""Skill rules against a plain count over all sets.  Postings are made up for the test."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobscope.functions.text import skill_phrases
from jobscope.operators.skill_rules import count_extensions, next_skill_rules, phrase_bitmaps


def plain_rules(baskets, least):
    held = Counter(frozenset(s) for b in baskets for k in range(1, len(set(b)) + 1) for s in itertools.combinations(set(b), k))
    return sorted((tuple(sorted(s - {x})), x, n, n / held[s - {x}]) for s, n in held.items() if len(s) > 1 and n >= least for x in s)


# 0.07 * 100 and 0.29 * 100 are no whole numbers in floating point.
@pytest.mark.parametrize("share,least", [(0.07, 7), (0.29, 29)])
def test_equals_plain_count(spark, share, least):
    rng = random.Random(least)
    odds = {"sql": 0.8, "SQL": 0.5, "excel": 0.6, "été": 0.3, "": 0.2, "c++": 0.1, "java": 0.4}
    cells = [", ".join(p for p in rng.sample(list(odds), 7) if rng.random() < odds[p]) for _ in range(98 - least)]
    cells += ["edge, case, edge"] * least + ["", ",,"]
    table = spark.createDataFrame([(c,) for c in cells], "Skills string")
    baskets = [r[0] for r in table.select(skill_phrases("Skills")).collect()]
    found = sorted(map(tuple, next_skill_rules(table, share).select(F.concat_ws("|", "skills"), "next_skill", "n", "confidence").collect()))
    expected = sorted(("|".join(skills), *rest) for skills, *rest in plain_rules(baskets, least))
    assert [f[:3] for f in found] == [e[:3] for e in expected] and ("case", "edge", least) in [f[:3] for f in found]
    assert [f[3] for f in found] == pytest.approx([e[3] for e in expected])


def test_no_postings_give_no_rules(spark):
    assert next_skill_rules(spark.createDataFrame([], "Skills string")).collect() == []


def test_tasks_count_whole_bitmaps_of_postings(spark):
    third = F.when(F.col("id") % 3 == 0, "b").otherwise("c")
    baskets = spark.range(0, 40000, 1, 2).select(F.array(F.lit("a"), third, F.lit("a")).alias("items"))
    bitmaps = phrase_bitmaps(baskets, ["a", "b"])
    assert bitmaps.count() <= 6
    assert [tuple(r) for r in count_extensions(bitmaps, 2, [((0,), [1])]).collect()] == [(0, 1, 13334)]

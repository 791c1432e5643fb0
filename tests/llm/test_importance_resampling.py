"""Importance resampling against a plain version.  All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from jobscope.llm import importance_resampling as resampling


def plain_features(text, longest):
    lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(docs, target, longest, buckets, least, share, seed):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s = Counter(bucket(f) for _, text in docs for f in plain_features(text, longest)[1])
    t = Counter(bucket(f) for text in target for f in plain_features(text, longest)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for key, text in docs:
        words, features = plain_features(text, longest)
        weight = sum(gain(bucket(f)) for f in features) // max(1, len(features))
        h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        rows.append((key, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words))
    fit = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i for i, r in enumerate(fit[: math.floor(share * len(fit))], 1)}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_a_plain_version(spark, longest):
    rng = random.Random(longest)
    words = ["Apple", "pear", "ÉTÉ", "été", "x", "12", "don't", "--", "\n", "a_b", "long" * 12, "١٣"]
    texts = [None, "", " ", "!?", "one", "y" * 30_000, *(" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(200))]
    docs = list(enumerate(texts))
    target = [None, "", *(" ".join(rng.choices(words[:4], k=9)) for _ in range(20))]
    table = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id bigint, text string, score int").repartition(4)
    found = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), 0.25, longest, 100, 20, 9)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == plain(docs, target, longest, 100, 20, 0.25, 9)
    assert resampling.resample(table.limit(0), table.limit(0)).count() == 0


def test_repeated_rows_and_keys_count_one_by_one(spark):
    rows = [(1, "a b " * 20), (1, "a b " * 20), (None, "a " * 30), (None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = resampling.resample(table, table, 1.0).collect()
    assert len(found) == 4 and sorted(r.rank or 0 for r in found) == [0, 1, 2, 3]


def test_equal_hashes_are_told_apart_by_their_bytes():
    grams, _ = resampling.find_grams(pa.array(["aa bb aa cc bb dddddddddd dddddddddx", "aa"]), 1)
    table = resampling.GramTable(grams, 1 << 30, hashed=lambda _: 7)
    assert len(table.used) == 5 and sorted(table.count[table.used]) == [1, 1, 1, 2, 3]
    assert len(np.unique(table.slots)) == 5

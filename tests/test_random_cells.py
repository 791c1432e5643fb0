"""Column functions on thousands of random cells against plain Python
versions of the same rules."""

import random
import re

import pytest
from pyspark.sql import functions as F

from jobscope.functions import min_years, skill_phrases, skill_words

WS = " \t\n\x0b\x0c\r"
ALPHABET = list("aAbB sS,,,  \t\n\x0b\x0c\r.-+019nulNUL;çΣİ") + ["null", "SQL", ", ", " ,"]


def python_phrases(cell):
    body = re.sub(rf"[{WS}]*,[{WS},]*\Z", "", cell)
    return [] if body == "" else re.split(rf"[{WS}]*,[{WS}]*", body)


def python_words(cell):
    return [w for w in cell.lower().split(" ") if w != ""]


def python_min_years(cell):
    token = re.match(r"[^-+ ]*", cell).group(0)
    if token == "null":
        return 0
    m = re.fullmatch(r"([0-9]*)(?:\.[0-9]*)?", token)
    if token == "" or m is None:
        return None
    value = int(m.group(1) or "0")
    return value if value <= 2147483647 else None


@pytest.fixture(scope="module")
def cells():
    rng = random.Random(5)
    out = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    out += [str(rng.randint(0, 10**12)) + rng.choice(["", " yrs", "-3", "+", ".5"]) for _ in range(500)]
    return out


def test_phrases_words_and_years(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = df.select(
        "c", skill_phrases("c").alias("p"), skill_words("c").alias("w"), min_years("c").alias("y")
    ).collect()
    for r in got:
        assert r.p == python_phrases(r.c), repr(r.c)
        assert r.w == python_words(r.c), repr(r.c)
        assert r.y == python_min_years(r.c), repr(r.c)


def test_lower_matches_python_on_random_unicode(spark):
    rng = random.Random(9)
    words = ["".join(chr(rng.choice([rng.randint(0x41, 0x5A), rng.randint(0xC0, 0x24F), 0x3A3, 0x130])) for _ in range(6)) for _ in range(500)]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    for r in df.select("w", F.lower("w").alias("l")).collect():
        assert r.l == r.w.lower()


def test_long_runs_take_linear_time(spark):
    import time

    # Made-up cells: long runs of spaces and commas around short words.
    n = 100_000
    cells = ["a" + " " * n + "b", "a" + "," * n + "b", "a" + " " * n, " ," * n + "x", "a" + " ," * n]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    t0 = time.time()
    got = [r.p for r in df.select(skill_phrases("c").alias("p")).collect()]
    assert time.time() - t0 < 60
    expected = [[cells[0]], ["a"] + [""] * (n - 1) + ["b"], [cells[2]], [""] * n + ["x"], ["a"]]
    assert got == expected

"""Languages of web pages.  All pages are made up for the tests."""

import random

from pyspark.sql import functions as F

from jobscope.llm import language_id

WORDS = {"en": "the of and to that with this from have was".split(), "de": "der die und das nicht mit ist von auf eine".split()}


def test_text_and_declared_language(spark):
    pages = [
        '<!DOCTYPE html><HTML class="a" LANG="en-GB"><style>p{margin:0}</style><script>var t=1;</script><p>one&nbsp;<b>two</b><!-- no -->',
        "<html><p lang=de>text", "<html data-lang='fr'>", "no markup", "", None, "<" * 100_000, "<html lang " * 20_000,
    ]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")
    rows = table.select("page_id", language_id.markup_language(F.col("html")).alias("lang"), language_id.page_text(F.col("html")).alias("text")).orderBy("page_id").collect()
    assert [r.lang for r in rows] == ["en-GB"] + [None] * 7
    assert rows[0].text.split() == ["one", "two"] and rows[3].text == "no markup" and rows[5].text is None


def test_pages_by_text_markup_and_address(spark):
    rng = random.Random(1)
    say = lambda lang, n: " ".join(rng.choice(WORDS[lang]) for _ in range(n))
    labelled = spark.createDataFrame([(say(lang, 12), lang) for lang in ["en", "de"] * 100], "text string, lang string")
    model = language_id.fit_text_model(labelled)
    pages = [(i, f"https://h{i % 7}.{lang}.example.{'de' if lang == 'de' else 'com'}/{i}", f'<html lang="{lang}"><p>{say(lang, 9)}') for i, lang in enumerate(["en", "de"] * 60)]
    pages += [(200, "https://a.com", f'<html lang="de"><p>{say("en", 200)}')]  # wrongly declared
    pages += [(201, None, None), (202, "https://x.de", "<html lang=de></html>"), (0, *pages[0][1:])]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn("language", F.lit("clashing"))
    rows = language_id.identify_page_languages(table, model).collect()
    found = {r.page_id: r.language for r in rows}
    assert len(rows) == len(pages) and all(found[i] == ("en", "de")[i % 2] for i in range(120))
    assert [found[i] for i in (200, 201, 202)] == ["en", "und", "und"]
    assert language_id.identify_page_languages(table.limit(0), model).count() == 0

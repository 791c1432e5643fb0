"""Imports, common spellings and monthly changes on rows made up for the tests."""

import datetime
import itertools
import os
import random

import csv_sequential
from pyspark.sql import functions as F
from sample_data import data_dir
from jobscope.operators.changes import report_changes
from jobscope.operators.frequency import value_counts
from jobscope.operators.spelling import common_spellings, normal_form, respelled, standardise
from jobscope.plans import csv_files, postings
from jobscope.schema import POSTING_COLUMNS
from jobscope.session import job_folder
from jobscope.sources.tables import read_postings, read_table


def test_import_takes_each_new_posting_once(spark, scratch):
    lines = read_table(spark, data_dir("odd"), "posting_csv_lines")
    records = csv_sequential.read_records([tuple(r) for r in lines.select("file_id", "line_no", "line").distinct().collect()])
    bad = {r[:2] for r in csv_sequential.rejected(records)}
    good = [r for r in records if r[:2] not in bad]
    complete = {p for p in csv_sequential.postings(good, POSTING_COLUMNS) if None not in p}
    known = sorted(complete)[::3]
    already = spark.createDataFrame([*known, (None,) * 8, *known[:2]], lines.sparkSession.read.parquet(data_dir("odd") + "/job_postings.parquet").schema)
    table = os.path.join(scratch, "imported")
    for _ in range(2):  # importing the files again adds nothing
        new = [tuple(r) for r in csv_files.import_records(lines, already, table).collect()]
        assert len(new) == len(set(new)) and set(new) == complete - set(known)
        assert sorted(map(tuple, spark.read.parquet(table).collect())) == sorted(new)
    grown = already.unionByName(spark.read.parquet(table))
    assert csv_files.import_records(lines, grown, table).count() == 0


def test_import_cuts_each_record_once(spark, scratch, monkeypatch):
    cut, seen = csv_files.csv_lines.csv_records, spark.sparkContext.accumulator(0)

    def see(fields):
        seen.add(1)
        return fields

    monkeypatch.setattr(csv_files.csv_lines, "csv_records", lambda lines: cut(lines).withColumn("fields", F.udf(see, "array<string>")("fields")))
    lines = [(1, 1, ",".join(POSTING_COLUMNS)), *((1, n, f"t{n},c,l,t,l,y,c,s") for n in range(2, 52))]
    known = spark.createDataFrame([], ", ".join(f"{c} string" for c in POSTING_COLUMNS))
    new = csv_files.import_records(spark.createDataFrame(lines, "file_id long, line_no long, line string"), known, os.path.join(scratch, "imported"))
    assert new.count() == 50 and seen.value == 50


def test_rows_of_a_frequent_value_are_spread(spark):
    names = F.when(F.col("id") % 10 == 0, F.concat(F.lit("e"), F.col("id"))).when(F.col("id") % 10 == 1, "ACME").otherwise("Acme")
    rows = spark.range(20000).select(names.alias("Company"), F.col("id").cast("string").alias("Skills"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = respelled(rows, common_spellings(value_counts(rows, "Company"), "Company"), "Company", 20000)
        parts = found.where("Company = 'Acme'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(p["count"] for p in parts) == 18000 and max(p["count"] for p in parts) < 4000


def test_standard_spellings_keep_their_laws(spark):
    rng = random.Random(4)
    spellings = ["Acme", "acme", " ACME", "Acme  Co", "acme co", "Acme\tCo ", "Été", "ÉTÉ", "", " ", "x"]
    rows = {tuple(rng.choice(spellings) for _ in range(3)) + (rng.choice("ab"),) for _ in range(400)}
    clean = spark.createDataFrame(sorted(rows), "Title string, Company string, Location string, Skills string")
    found = standardise(clean)
    result = [tuple(r) for r in found.collect()]
    assert len(set(result)) == len(result) <= len(rows)
    for at, column in enumerate(("Title", "Company", "Location")):
        forms = found.select(column, normal_form(column).alias("form")).distinct().collect()
        assert len({r.form for r in forms}) == len(forms)
        counts = {s: sum(r[at] == s for r in rows) for s in {r[at] for r in rows}}
        fold = lambda s: " ".join(s.split()).lower()
        for value in {r[at] for r in result}:
            rivals = [s for s in counts if fold(s) == fold(value)]
            assert value == min(rivals, key=lambda s: (-counts[s], s))


def feed_row(month, title, company="c", skills="s", scraped=1):
    cells = {c: "x" for c in POSTING_COLUMNS} | {"Title": title, "Company": company, "Skills": skills}
    return (datetime.datetime(2026, month, scraped, 12), *cells.values())


def test_changes_between_months(spark):
    rows = [feed_row(1, "A"), feed_row(1, "A", "d"), feed_row(1, "B"), feed_row(2, "B"), feed_row(2, "B", scraped=2), feed_row(2, "C"), feed_row(4, "A"), feed_row(4, None)]
    table = spark.createDataFrame(rows, ", ".join(["scraped_at timestamp", *(f"{c} string" for c in POSTING_COLUMNS)]))
    found = {(r.month.month, r.item): tuple(r)[3:] for r in report_changes(table).where("section = 'titles'").collect()}
    assert found == {
        (1, "A"): (2, 1, 0, None),
        (1, "B"): (1, 2, 0, None),
        (2, "A"): (0, None, 2, 1),  # gone
        (2, "B"): (1, 1, 1, 2),  # the copy of another day counts once
        (2, "C"): (1, 1, 0, None),
        (4, "A"): (1, 1, 0, None),  # March has no postings: it has no rows and nothing to compare with
    }
    assert report_changes(table.limit(0)).count() == 0


def test_snapshots_stand_side_by_side(spark):
    root = job_folder(spark)
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    first, second = (sorted(map(tuple, postings.report_snapshot(spark, data_dir("odd")).collect())) for _ in range(2))
    assert first == second
    new = [f for f in os.listdir(root) if f not in before and f.startswith("report_snapshot-")]
    assert len(new) == 2 and all(len(os.listdir(os.path.join(root, f))) == 11 for f in new)
    sums = {s: sum(r[2] for r in rows) for s, rows in itertools.groupby(first, key=lambda r: r[0])}
    after = dict(r[1:] for r in first if r[0] == "counts")["rows_after"]
    assert sums["companies"] == sums["titles"] == sums["locations"] == after


def test_jobs_on_an_empty_table(spark, scratch):
    read_postings(spark, data_dir("odd")).limit(0).write.parquet(os.path.join(scratch, "job_postings.parquet"))
    for job in (postings.posting_model, postings.company_clusters_profile, postings.next_skill_rules, postings.standardise_postings):
        assert job(spark, scratch).count() == 0

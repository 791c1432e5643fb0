"""Reading CSV files held as a table of lines, against a sequential reader."""

import pytest

import csv_sequential as seq
from compare import rows_of, same_rows
from jobscope.sources.csv_lines import classify_records, csv_records, load_postings_csv, rejected_records
from sample_data import data_dir
from jobscope.schema import POSTING_COLUMNS
from jobscope.sources import csv_lines
from jobscope.plans.csv_files import validate_csv_files

HEADER = ",".join(POSTING_COLUMNS)

# Made-up export files exercising quoting and the dirt of real exports.
FILES = {
    1: [
        HEADER,
        'Clerk,Acme,North,Full Time,Entry,1 yr,X,"SQL, Excel"',
        'Nurse ""Urgent"",Elm,West,Full Time,Senior,2 yrs,X,Care',
        '"Nurse ""Urgent""",Elm,West,Full Time,Senior,2 yrs,X,Care',
        '"Clerk \\"Urgent\\"",Acme,North,Full Time,Entry,1 yr,X,SQL',
        "",
        HEADER,
        'Cook,Dune,West,Part Time,Entry,null yrs,X,"Cooking',
        "",
        'continued, on next line"',
        "#### export interrupted ####",
        "Short,Row,Only",
        "A,B,C,D,E,F,G,H,Ninth",
        '"bad"quote,B,C,D,E,F,G,H',
        ",,,,,,,",
        '"",x,,,,,,""',
    ],
    2: [
        HEADER + "\r",
        "Driver,Go,East,Full Time,Entry,3+ yrs,Y,Driving\r",
        '"Multi\r',
        'line\r',
        'title",Co,East,Full Time,Entry,3+ yrs,Y,"a,b"\r',
        "\r",
        'Last,Co,East,Full Time,Entry,1,Y,"never closed',
        "more text",
    ],
    3: [
        "Skills,Title,Company,Location,Type,Level,YearsExp,Country",
        '"x, y",Reordered,Co,L,T,Lv,1,C',
    ],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(f, i + 1, line) for f, ls in FILES.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_id long, line_no long, line string")


@pytest.mark.parametrize("block", [csv_lines.BLOCK_LINES, 1, 2, 3])
def test_records_match_sequential_reader(lines, block):
    records = seq.read_records([tuple(r) for r in lines.collect()])
    got = rows_of(csv_lines.load_postings_csv(lines, block_lines=block).collect())
    assert same_rows(got, rows_of(seq.postings(records, POSTING_COLUMNS)), ordered=False) is None
    classified = csv_lines.classify_records(csv_lines.csv_records(lines, block))
    rejected = rows_of(csv_lines.rejected_records(classified).collect())
    assert same_rows(rejected, rows_of(seq.rejected(records)), ordered=False) is None


def test_specific_values(lines):
    got = {r.Title: r for r in csv_lines.load_postings_csv(lines).collect()}
    assert 'Nurse ""Urgent""' in got and 'Nurse "Urgent"' in got
    assert got['Clerk "Urgent"'].Skills == "SQL"
    assert got["Cook"].Skills == "Cooking\n\ncontinued, on next line"
    assert got["Multi\nline\ntitle"].Skills == "a,b"
    assert got["Driver"].Skills == "Driving"
    assert got["Reordered"].Skills == "x, y" and got["Reordered"].Company == "Co"
    assert got["Last"].Skills == "never closed\nmore text"
    assert got["Short"].Location == "Only" and got["Short"].Type is None
    assert got[None].Company in ("x", None)


def test_rejections(lines):
    v = validate_csv_files(lines)
    reasons = {(r.file_id, r.line_no): (r.reason, r.fields) for r in v.rejected.collect()}
    assert reasons[(1, 11)] == ("too_few_fields", 1)
    assert reasons[(1, 12)] == ("too_few_fields", 3)
    assert reasons[(1, 13)] == ("too_many_fields", 9)
    assert reasons[(1, 14)] == ("bad_quotes", None)
    assert reasons[(2, 7)] == ("bad_quotes", None)
    counts = {r.file_id: (r.accepted, r.rejected) for r in v.per_file.collect()}
    assert counts[1][1] == 4 and counts[2] == (2, 1)
    assert v.accepted.count() == sum(a for a, _ in counts.values())


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("block", [csv_lines.BLOCK_LINES, 50])
def test_sample_files(spark, sample, block):
    lines = spark.read.parquet(data_dir(sample) + "/posting_csv_lines.parquet")
    records = seq.read_records([tuple(r) for r in lines.collect()])
    got = rows_of(csv_lines.load_postings_csv(lines, block_lines=block).collect())
    assert same_rows(got, rows_of(seq.postings(records, POSTING_COLUMNS)), ordered=False) is None
    rejected = rows_of(
        csv_lines.rejected_records(csv_lines.classify_records(csv_lines.csv_records(lines, block))).collect()
    )
    assert same_rows(rejected, rows_of(seq.rejected(records)), ordered=False) is None


def test_publish_outputs(spark, lines, scratch):
    import os

    from jobscope.plans.csv_files import load_and_publish
    from jobscope.plans.publish import read_published

    table = os.path.join(scratch, "postings")
    loaded = load_and_publish(lines, table)
    assert read_published(spark, table).count() == loaded.count() == csv_lines.load_postings_csv(lines).count()
    assert [f.name for f in loaded.schema.fields] == list(POSTING_COLUMNS)
    out = validate_csv_files(lines).publish(os.path.join(scratch, "checks"))
    assert out["quarantine"].count() == 5
    assert out["per_file"].count() == 3


def _random_files(seed, files=4, lines=60):
    # Made-up export files: random fields with quotes, escapes and commas.
    import random

    rng = random.Random(seed)
    pieces = ["a", "b", "Acme", " ", ",", '"', '""', '\\"', "\\", "x,y", "#", "\t"]
    out = {}
    for f in range(files):
        rows = [HEADER + ("\r" if f % 2 else "")]
        for _ in range(lines):
            kind = rng.random()
            if kind < 0.08:
                rows.append("")
            elif kind < 0.12:
                rows.append(HEADER)
            else:
                fields = []
                for _ in range(rng.choice([1, 7, 8, 8, 8, 9])):
                    text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 4)))
                    fields.append(f'"{text}"' if rng.random() < 0.4 else text)
                rows.append(",".join(fields) + ("\r" if f % 2 else ""))
        out[f + 10] = rows
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("block", [4, 1000])
def test_random_files_match_sequential_reader(spark, seed, block):
    files = _random_files(seed)
    rows = [(f, i + 1, line) for f, ls in files.items() for i, line in enumerate(ls)]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, line string")
    records = seq.read_records(rows)
    got = rows_of(csv_lines.load_postings_csv(lines, block_lines=block).collect())
    assert same_rows(got, rows_of(seq.postings(records, POSTING_COLUMNS)), ordered=False) is None
    classified = csv_lines.classify_records(csv_lines.csv_records(lines, block))
    rejected = rows_of(csv_lines.rejected_records(classified).collect())
    assert same_rows(rejected, rows_of(seq.rejected(records)), ordered=False) is None


def test_very_long_fields(spark):
    # Made-up lines with fields far longer than any posting, one spanning lines.
    big = "x" * 50000
    rows = [
        (7, 1, HEADER),
        (7, 2, f'T,C,L,Ty,Lv,1,Co,"{big}, {big}"'),
        (7, 3, f'"{big}'),
        (7, 4, f'{big}",b,c,d,e,f,g,h'),
        (7, 5, 'a,b,c,d,e,f,g,"' + 'ab""' * 10000 + '"'),
    ]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, line string")
    got = sorted((len(r.Title or ""), len(r.Skills or "")) for r in csv_lines.load_postings_csv(lines).collect())
    assert got == [(1, 30000), (1, 100002), (100001, 1)]


def test_quoted_header_after_a_byte_order_mark(spark):
    lines = ['\ufeff"Title","Company",Location,Type,Level,YearsExp,"Country",Skills', '"Nurse ""A""",Acme,Cairo,Full Time,Entry,1,Egypt,"a, b"', "Clerk,Acme"]
    table = spark.createDataFrame([(1, i + 1, line) for i, line in enumerate(lines)], "file_id bigint, line_no bigint, line string")
    got = {tuple(row) for row in load_postings_csv(table).collect()}
    assert got == {('Nurse "A"', "Acme", "Cairo", "Full Time", "Entry", "1", "Egypt", "a, b"), ("Clerk", "Acme", *[None] * 6)}
    rejected = rejected_records(classify_records(csv_records(table))).collect()
    assert [(r.line_no, r.fields, r.reason) for r in rejected] == [(3, 2, "too_few_fields")]

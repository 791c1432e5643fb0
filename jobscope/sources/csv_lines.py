"""Postings CSV files delivered as a table of lines.

Each ``file_id`` is one CSV file, its lines numbered from 1; line 1 is the
header.  A field that starts with a double quote runs to its closing quote
and may hold commas and line breaks, so one record may span several lines.
Inside quotes a doubled quote or a backslash before a quote stands for one
quote; a quote inside an unquoted field is ordinary.

Cutting lines into records needs, for every line, whether it starts inside a
quoted field.  That depends on all earlier lines of the file, so it is a
prefix scan.  Each line's effect on the quote state is one of four functions
(stay closed, become open, keep, flip), computed per line with a JVM regex.
The functions are composed in two levels: each block of ``block_lines``
lines is folded in order into one summary row, the summaries of a file are
chained by a window over one small row per block, and each line then finds
its state from its block's start and a window over its block.  No task ever
holds more than one block of a file, so a file with a third of all lines
still spreads over the cluster.

Single-line records (nearly all) never leave their scan partition; only the
lines of multi-line records are grouped to be joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.schema import POSTING_COLUMNS

# One unit of quoted content: any character but a quote or backslash, a
# doubled quote, or a backslash (taking the quote after it, if any).
_Q = r'(?:[^"\\]|""|\\"?)'
# One field from its start: quoted (closing quote, then any junk up to the
# next comma), unquoted (not starting with a quote), or empty.  Atomic, so
# matching never backtracks into a field.
_FIELD = rf'(?>"{_Q}*+"[^,]*+|[^",][^,]*+|)'

# A line that starts at a record start and ends inside an open quoted field.
OPENS_FROM_CLOSED = rf'^(?:{_FIELD},)*+"{_Q}*+\z'
# A line that starts inside a quoted field and ends inside one.
OPENS_FROM_OPEN = rf'^{_Q}*+(?:"[^,]*+,(?:{_FIELD},)*+"{_Q}*+)?\z'

# Each field of a record: group 1 is the field's raw text.  A field starts at
# the record start or right after a separating comma.
FIELD_TEXT = rf'(?:^|(?<=,))("{_Q}*+"[^,]*+|"{_Q}*+\z|[^,]*+)'
# A well-quoted field: opening quote, content, closing quote, nothing else.
WELL_QUOTED = rf'^"{_Q}*+"\z'
# Parts of a quoted field: content after the opening quote, then anything
# after the closing quote.
_QUOTED_PARTS = rf'(?s)^"({_Q}*+)"?(.*)\z'

BLOCK_LINES = 1 << 16


def _stripped(line: Column) -> Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(line, r"\A\x{FEFF}|\r\z", "")


def _odd(n: Column) -> Column:
    return (n % 2) == 1


def _with_prefix(df: DataFrame, part: list[str], order: str, const_v: Column, is_flip: Column) -> DataFrame:
    """Adds ``_n``, the number of earlier 'flip' rows, and ``_c``, the struct
    (v, n) of the last earlier 'constant' row (its value and the flips before
    it), over ``part`` ordered by ``order``."""
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_n", F.coalesce(F.sum(is_flip.cast("long")).over(w), F.lit(0)))
    return df.withColumn(
        "_c",
        F.last(F.when(const_v.isNotNull(), F.struct(const_v.alias("v"), F.col("_n").alias("n"))), True).over(w),
    )


def _state_before(start: Column) -> Column:
    """Quote state before a row from its exclusive prefix (``_n``, ``_c``):
    the last constant's value flipped once per later flip, or, without one,
    the partition's ``start`` state flipped once per flip."""
    c = F.col("_c")
    return F.when(c.isNull(), start != _odd(F.col("_n"))).otherwise(
        c["v"] != _odd(F.col("_n") - c["n"])
    )


def _quote_flags(text: Column) -> tuple[Column, Column]:
    """Whether a line ends inside a quoted field when it starts outside one,
    and when it starts inside one."""
    return text.rlike(OPENS_FROM_CLOSED), text.rlike(OPENS_FROM_OPEN)


def block_summaries(base: DataFrame) -> DataFrame:
    """One row per (file_id, _b): ``_start``, whether the block starts inside
    a quoted field; ``_start_line``, the last line before the block that
    starts a record; and the file's header.

    Each block's lines are reduced in line order by a fold over at most
    ``block_lines`` small entries (line number and two flags), giving the
    block's end state and its last record start for either start state.
    Only those entries are shuffled, not the lines' text.  The blocks of a
    file are then chained by a window over one row per block.
    """
    opens, from_open = _quote_flags(F.col("text"))
    entries = base.select(
        "file_id",
        "_b",
        F.struct("line_no", opens.alias("c"), from_open.alias("o")).alias("e"),
        F.when(F.col("line_no") == 1, F.col("text")).alias("_h"),
    )
    grouped = entries.groupBy("file_id", "_b").agg(
        F.array_sort(F.collect_list("e")).alias("es"), F.max("_h").alias("_header")
    )
    start = F.struct(
        F.lit(False).alias("c"),
        F.lit(True).alias("o"),
        F.lit(None).cast("long").alias("lc"),
        F.lit(None).cast("long").alias("lo"),
    )

    def step(acc: Column, e: Column) -> Column:
        # c / o: the state so far if the block started outside / inside
        # quotes; lc / lo: the last line that started outside quotes.
        return F.struct(
            F.when(acc["c"], e["o"]).otherwise(e["c"]).alias("c"),
            F.when(acc["o"], e["o"]).otherwise(e["c"]).alias("o"),
            F.when(~acc["c"], e["line_no"]).otherwise(acc["lc"]).alias("lc"),
            F.when(~acc["o"], e["line_no"]).otherwise(acc["lo"]).alias("lo"),
        )

    folded = grouped.select("file_id", "_b", "_header", F.aggregate("es", start, step).alias("f"))
    f = F.col("f")
    const_v = F.when(f["c"] == f["o"], f["c"])
    flip = f["c"] & ~f["o"]
    blocks = _with_prefix(folded, ["file_id"], "_b", const_v, flip)
    blocks = blocks.withColumn("_start", _state_before(F.lit(False)))
    before = Window.partitionBy("file_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    last_start = F.when(F.col("_start"), f["lo"]).otherwise(f["lc"])
    header_text = F.max("_header").over(Window.partitionBy("file_id"))
    return blocks.select(
        "file_id",
        "_b",
        "_start",
        F.last(last_start, True).over(before).alias("_start_line"),
        header_text.alias("header_text"),
    ).withColumn("header", F.transform(split_fields("header_text"), field_value))


def line_states(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Each line with ``open_before`` (it starts inside a quoted field),
    ``opens`` (it ends inside one when it starts outside), ``record_line``
    (the first line of the record it belongs to) and its file's header.

    ``lines`` has file_id, line_no and line.  The lines' text is shuffled
    once, by (file_id, block); block summaries come from a second read that
    shuffles only line numbers and flags.
    """
    base = lines.select(
        "file_id",
        "line_no",
        _stripped(F.col("line")).alias("text"),
        F.floor((F.col("line_no") - 1) / block_lines).alias("_b"),
    )
    blocks = block_summaries(base)
    # The windows below need this partitioning anyway; taking it first lets
    # the per-line regexes run after the shuffle, spread over its partitions
    # however few and large the input files are.
    x = base.repartition("file_id", "_b")
    opens, from_open = _quote_flags(F.col("text"))
    x = x.withColumn("opens", opens).withColumn("_fo", from_open)
    # Each line maps the state before it to the state after it: constant
    # when both start states end alike, else keep or flip.
    const_v = F.when(F.col("opens") == F.col("_fo"), F.col("opens"))
    flip = F.col("opens") & ~F.col("_fo")
    x = _with_prefix(x, ["file_id", "_b"], "line_no", const_v, flip)

    y = x.join(blocks, ["file_id", "_b"], "left")
    inside = F.when(F.col("_start"), _state_before(F.lit(True))).otherwise(_state_before(F.lit(False)))
    y = y.withColumn("open_before", inside)
    upto = Window.partitionBy("file_id", "_b").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    in_block = F.last(F.when(~F.col("open_before"), F.col("line_no")), True).over(upto)
    return y.withColumn("record_line", F.coalesce(in_block, F.col("_start_line"))).select(
        "file_id", "line_no", "text", "opens", "open_before", "record_line", "header_text", "header"
    )


def split_fields(text: Column | str) -> Column:
    """The raw text of each field of a record, quotes and escapes kept."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(t, F.lit(FIELD_TEXT), 1)


def field_value(raw: Column) -> Column:
    """A field's value: quotes removed and escaped quotes resolved; any text
    after a closing quote is kept; an empty value is null."""
    content = F.regexp_extract(raw, _QUOTED_PARTS, 1)
    junk = F.regexp_extract(raw, _QUOTED_PARTS, 2)
    quoted = F.concat(F.regexp_replace(content, r'""|\\"', '"'), junk)
    value = F.when(F.startswith(raw, F.lit('"')), quoted).otherwise(raw)
    return F.when(value != "", value)


def csv_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Records of every file: file_id, line_no (of its first line), raw (its
    lines joined by a line feed), fields (raw field texts) and header (the
    field names of its file's header).

    Blank lines, line 1 and lines equal to the file's header are not
    records, unless they lie inside a quoted field.  A record spans several
    lines exactly when its first line opens a quoted field; only those
    records' lines are grouped, the rest stay where the scan left them.
    """
    y = line_states(lines, block_lines)
    starts = (
        ~F.col("open_before")
        & (F.col("line_no") > 1)
        & (F.col("text") != "")
        & (F.col("text") != F.coalesce(F.col("header_text"), F.lit("")))
    )
    single = y.where(starts & ~F.col("opens")).select(
        "file_id", "line_no", F.col("text").alias("raw"), "header"
    )
    # Lines continuing the header (only if it opens a quote) have no record.
    parts = y.where((starts & F.col("opens")) | (F.col("open_before") & (F.col("record_line") > 1)))
    multi = (
        parts.groupBy("file_id", "record_line")
        .agg(
            F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"),
            F.first("header").alias("header"),
        )
        .select(
            "file_id",
            F.col("record_line").alias("line_no"),
            F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("raw"),
            "header",
        )
    )
    return single.unionByName(multi).withColumn("fields", split_fields("raw"))


def to_postings(records: DataFrame, columns: Sequence[str] = POSTING_COLUMNS) -> DataFrame:
    """One row per record with the named columns as nullable strings, each
    taken from the field at that name's position in its file's header;
    missing fields are null and extra fields are dropped."""
    out = []
    for name in columns:
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        out.append(F.when(pos > 0, F.get(F.col("fields"), pos - 1)).alias(name))
    # A second step, since a field's value names its text several times.
    return records.select(*out).select(*[field_value(F.col(name)).alias(name) for name in columns])


def load_postings_csv(lines: DataFrame, columns: Sequence[str] = POSTING_COLUMNS, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Postings read from a table of CSV lines (file_id, line_no, line)."""
    return to_postings(csv_records(lines, block_lines), columns)


def classify_records(records: DataFrame) -> DataFrame:
    """Adds ``field_count`` and ``reason``: ``bad_quotes`` if a quoted field
    is never closed or its closing quote is followed by anything but a comma
    or the record end; else ``too_few_fields`` or ``too_many_fields`` if the
    count differs from the number of posting columns; else null (accepted)."""
    bad = F.exists("fields", lambda f: F.startswith(f, F.lit('"')) & ~f.rlike(WELL_QUOTED))
    count = F.size("fields").cast("int")
    width = len(POSTING_COLUMNS)
    reason = (
        F.when(bad, F.lit("bad_quotes"))
        .when(count < width, F.lit("too_few_fields"))
        .when(count > width, F.lit("too_many_fields"))
    )
    return records.withColumn("field_count", count).withColumn("reason", reason)


def rejected_records(classified: DataFrame) -> DataFrame:
    """Quarantine rows: file_id, line_no, fields (null for bad quotes),
    reason and raw."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_id",
        "line_no",
        F.when(F.col("reason") != "bad_quotes", F.col("field_count")).alias("fields"),
        "reason",
        "raw",
    )


def accepted_postings(classified: DataFrame, columns: Sequence[str] = POSTING_COLUMNS) -> DataFrame:
    """The accepted records as postings."""
    return to_postings(classified.where(F.col("reason").isNull()), columns)


def validation_counts(classified: DataFrame) -> DataFrame:
    """Per file: accepted and rejected records."""
    return classified.groupBy("file_id").agg(
        F.count_if(F.col("reason").isNull()).cast("bigint").alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("rejected"),
    )

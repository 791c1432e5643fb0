"""Language identification by Bayesian fusion of independent evidence.

The log-posterior of a language is the sum of

- the text's likelihood under a byte n-gram model of the language;
- the declared markup language, through how often declarations are right;
- the suffix of the address (``.de``), through the languages seen under it;
- the host's prior, smoothed towards its parent domain's and that towards the
  whole corpus's, from grouped counts over all rows.

Text outweighs the rest as it gets longer.  A text is ``und`` (undetermined)
if all this evidence together speaks for random bytes rather than for any
language.  Digits and long hexadecimal runs say nothing about the language
and are left out of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.llm.arrow import free_memory
from jobscope.llm.joins import computed
from jobscope.sources.tables import read_table

#: Labelled texts of each language that the text model is fitted on, if there are as many.
TRAINING_TEXTS = 20_000
#: Most languages that a model tells apart.
LANGUAGES = 1_000
#: Hashed byte trigrams are counted in this many cells.
CELLS = 1 << 16
#: Log-likelihood of a text counts as if neighbouring trigrams told this share.
INDEPENDENCE = 0.25
#: How often a declared language is the true one.
DECLARED_RIGHT = 0.9
#: Rows that a parent's distribution weighs in that of a host or suffix.
PRIOR_ROWS = 20.0
UNDETERMINED = "und"

# Numbers, keys and digests, with the space before them.
_NO_PROSE = re.compile(r"\s?(?:[0-9A-Fa-f]{16,}|\d+)")
_LETTER = re.compile(r"[^\W\d_]")


def _cells(data: np.ndarray) -> np.ndarray:
    """The cell of each byte trigram of lower-cased text."""
    folded = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    mixed = folded[:-2] * np.uint32(0x9E3779B1) ^ folded[1:-1] * np.uint32(0x85EBCA6B) ^ folded[2:] * np.uint32(0xC2B2AE35)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)


def _bytes_of(text: str | None) -> np.ndarray:
    """The bytes that tell the language; none if no letters are left."""
    prose = _NO_PROSE.sub("", text or "")
    return np.frombuffer(f" {prose} ".encode("utf-8", "surrogatepass") if _LETTER.search(prose) else b"", np.uint8)


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios of trigram cells against random text, per language."""

    languages: tuple[str, ...]
    weights: np.ndarray  # a row per cell, a column per language

    def score(self, text: str | None) -> np.ndarray | None:
        """One log-likelihood ratio per language; None for a text without letters."""
        data = _bytes_of(text)
        if not len(data):
            return None
        total = np.zeros(len(self.languages), np.float64)
        for at in range(0, len(data) - 2, 1 << 20):  # bounded memory for very long texts
            total += self.weights[_cells(data[at : at + (1 << 20) + 2])].sum(axis=0, dtype=np.float64)
        return INDEPENDENCE * total


def fit_text_model(df: DataFrame, text: str = "text", language: str = "lang", most: int = TRAINING_TEXTS) -> TextModel:
    """Fits the text model on a random sample of about ``most`` texts of each language.

    A language with fewer texts is fitted on all of them, so that the model
    knows every labelled language however large the table is.  Of more than
    :data:`LANGUAGES` different labels, the commonest count.  Each task sums
    up its texts and passes on the cells that they fill.  Without labelled
    texts the model knows no language.
    """
    labelled = df.select(F.col(text).alias("text"), F.col(language).alias("lang")).where("text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()}
    if not counts:
        return TextModel((), np.zeros((CELLS, 0), np.float32))
    chosen = labelled.sampleBy("lang", {lang: min(1.0, most / n) for lang, n in counts.items()}, seed=7)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                data = _bytes_of(value.as_py())
                if len(data) >= 3:
                    tables[lang] = tables.get(lang, 0) + np.bincount(_cells(data), minlength=CELLS)
        for lang, table in tables.items():
            filled = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(filled)), pa.array(filled.astype(np.int32)), pa.array(table[filled])], names=["lang", "cell", "n"])

    # At most one row per language and cell reaches the driver.
    cells = chosen.mapInArrow(count, "lang string, cell int, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(cells["lang"]))
    tables = np.full((len(languages), CELLS), 0.5)
    tables[np.searchsorted(languages, cells["lang"]), cells["cell"]] += cells["n"]
    return TextModel(tuple(languages), np.log(tables / tables.sum(axis=1, keepdims=True) * CELLS).T.astype(np.float32))


def address_host(address: Column) -> Column:
    """The lower-cased host of a URL; any other address is its own host."""
    return F.lower(F.regexp_extract(address, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#]*)", 1))


def _shares(counts: DataFrame, by: str, languages: tuple[str, ...], parent: Column) -> Column:
    """Smoothed distribution over the languages as an array."""
    return F.array(*[(F.col(f"{by}_{i}") + PRIOR_ROWS * parent[i]) / (F.col(f"{by}_rows") + PRIOR_ROWS) for i in range(len(languages))])


def host_priors(df: DataFrame, host: str, language: str, languages: tuple[str, ...]) -> DataFrame:
    """``host`` and ``prior``, an array of log-probabilities, one per language.

    ``lift`` says how far they lie above the languages' shares of the whole table.
    Hosts are smoothed towards their suffix (what follows the last dot) and
    suffixes towards the whole table.  Counts are pre-aggregated in each task.
    """
    counts = [F.count(F.when(F.col("language") == lang, 1)) for lang in languages]
    rows = df.select(F.coalesce(F.col(host), F.lit("")).alias("host"), F.col(language).alias("language"))
    hosts = rows.groupBy("host").agg(*[c.alias(f"host_{i}") for i, c in enumerate(counts)])
    n = range(len(languages))
    hosts = hosts.withColumn("host_rows", sum((F.col(f"host_{i}") for i in n), F.lit(0)))
    hosts = hosts.withColumn("suffix", F.when(F.contains("host", F.lit(".")), F.substring_index("host", ".", -1)).otherwise(""))
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(f"host_{i}").alias(f"suffix_{i}") for i in n], F.sum("host_rows").alias("suffix_rows"))
    whole = hosts.agg(*[F.sum(f"host_{i}") for i in n]).first() if languages else []
    total = sum(c or 0 for c in whole) + len(languages)
    root = F.array(*[F.lit(((c or 0) + 1) / total) for c in whole])
    suffixes = suffixes.select("suffix", _shares(suffixes, "suffix", languages, root).alias("parent"))
    joined = hosts.join(suffixes, "suffix")
    priors = joined.select("host", F.transform(_shares(joined, "host", languages, F.col("parent")), lambda p: F.log(p)).alias("prior"))
    return priors.withColumn("lift", F.zip_with("prior", root, lambda p, share: p - F.log(share)))


def identify_languages(
    df: DataFrame,
    model: TextModel,
    text: str = "text",
    declared: str | None = None,
    address: str | None = None,
) -> DataFrame:
    """``df`` with ``language``, its posterior ``confidence`` and ``text_evidence``.

    ``declared`` names a column with the markup's language (``en-GB`` counts
    as ``en``), ``address`` one with a URL or host.  Either may be absent or
    null and then says nothing.  ``text_evidence`` is the best language's
    log-likelihood ratio against random bytes, from the text alone.

    A language is possible if text, declaration and host together make it
    likelier than random bytes; the host counts by how much more common the
    language is there than elsewhere, so that rare languages aren't ruled out.
    Texts without a possible language or without letters, nulls and empty
    texts included, are ``und`` with confidence 0.  Columns of these three
    names are replaced.
    """
    languages = model.languages
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def text_scores(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        free_memory()
        known = shared.value
        for part in parts:
            yield pd.Series([known.score(value) for value in part])

    df = df.drop("language", "confidence", "text_evidence")
    columns = df.columns
    if not languages:
        return df.withColumns({"language": F.lit(UNDETERMINED), "confidence": F.lit(0.0), "text_evidence": F.lit(0.0)})
    flat = F.array(*[F.lit(0.0)] * len(languages))
    stated = F.lower(F.regexp_extract(F.col(declared), "^[A-Za-z]+", 0)) if declared else F.lit(None).cast("string")
    # Against a declaration by chance: any of the languages, or another one.
    chance = 1 / (len(languages) + 1)
    right, wrong = np.log(DECLARED_RIGHT / chance), np.log((1 - DECLARED_RIGHT) / max(1, len(languages) - 1) / chance)
    known = F.array(*[F.when(stated == lang, float(right)).otherwise(float(wrong)) for lang in languages])
    evidence = F.when(stated.isin(*languages), known).otherwise(flat)
    if address:
        df = df.withColumn("__host", F.coalesce(address_host(F.col(address)), F.lit("")))
        counted = df.select("__host", stated.alias("__stated"))
        priors = host_priors(counted, "__host", "__stated", languages).select(F.col("host").alias("__host"), F.col("prior").alias("__prior"), F.col("lift").alias("__lift"))
        df = df.join(computed(priors), "__host", "left")
    else:
        df = df.withColumns({"__prior": flat, "__lift": flat})
    scored = df.withColumn("__text", text_scores(F.col(text))).withColumn("__other", evidence)
    names = F.array(*[F.lit(lang) for lang in languages]).cast("array<string>")
    fused = F.transform(
        F.arrays_zip("__text", "__prior", "__lift", "__other", names.alias("__name")),
        lambda e: F.struct(
            (e["__text"] + e["__other"] + e["__prior"]).alias("score"),
            e["__name"].alias("name"),
            (e["__text"] + e["__other"] + e["__lift"] > 0).alias("possible"),
        ),
    )
    scored = scored.withColumn("__all", fused).withColumn("__best", F.array_max(F.filter("__all", lambda e: e["possible"])))
    found = F.col("__best").isNotNull()
    share = 1 / F.aggregate("__all", F.lit(0.0), lambda acc, e: acc + F.exp(e["score"] - F.col("__best.score")))
    return scored.select(
        *columns,
        F.when(found, F.col("__best.name")).otherwise(UNDETERMINED).alias("language"),
        F.when(found, share).otherwise(0.0).alias("confidence"),
        F.coalesce(F.array_max("__text"), F.lit(0.0)).alias("text_evidence"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and whether it is ``kept``.

    A document is kept if its text is in any of the corpus's languages.  Its
    source takes the place of the host.
    """
    documents = read_table(spark, folder, "documents")
    found = identify_languages(documents.select("doc_id", "text", "lang", "source"), fit_text_model(documents), declared="lang", address="source")
    return found.select("doc_id", "language", "confidence", "text_evidence", (F.col("language") != UNDETERMINED).alias("kept"))


def markup_language(html: Column) -> Column:
    """The language that a page's ``html`` element declares, or null."""
    found = F.regexp_extract(html, r"""(?i)<html\b[^<>]*?\slang\s*=\s*["']?([A-Za-z][A-Za-z-]*)""", 1)
    return F.when(found != "", found)


def page_text(html: Column) -> Column:
    """The text of a page: without tags, scripts, styles, comments and entities."""
    return F.regexp_replace(html, r"(?i)<(?:script|style)\b[^<>]*>[^<]*|<[^<>]*>|&#?\w{1,20};", " ")


def identify_page_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """``page_id``, ``declared`` language and the columns of :func:`identify_languages`.

    ``pages`` has ``page_id``, ``url`` and ``html``.  The page's text, the
    language that its markup declares, the suffix of its address and its host
    are weighed together.  A null page has no text and is ``und``.
    """
    read = pages.select("page_id", "url", page_text(F.col("html")).alias("text"), markup_language(F.col("html")).alias("declared"))
    found = identify_languages(read, model, declared="declared", address="url")
    return found.select("page_id", "declared", "language", "confidence", "text_evidence")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, by a text model of the labelled documents."""
    return identify_page_languages(read_table(spark, folder, "pages"), fit_text_model(read_table(spark, folder, "documents")))


def keep_known_languages(documents: DataFrame) -> DataFrame:
    """The documents whose language is known, with their columns unchanged.

    If no text is labelled, no language can be told and all documents stay.
    """
    model = fit_text_model(documents)
    if not model.languages:
        return documents
    whole = documents.select("text", "lang", "source", F.struct("*").alias("document"))
    found = identify_languages(whole, model, declared="lang", address="source")
    return found.where(F.col("language") != UNDETERMINED).select("document.*")

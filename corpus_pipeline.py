"""Prepares a corpus for language-model training, stage by stage.

Every stage takes (spark, documents, folder of tables) and returns documents;
each result is written as Parquet and read again as the next stage's input,
so a lost executor costs at most one stage.  The last stage returns the
tokenised corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm.byte_pair import encode_texts
from jobscope.llm.decontamination import drop_leaking
from jobscope.llm.language_id import keep_known_languages
from jobscope.llm.personal_data import mask_personal_data
from jobscope.llm.shingle_join import keep_one_per_component
from jobscope.session import fresh_job_folder
from jobscope.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language cannot be told."""
    return keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return keep_one_per_component(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return drop_leaking(docs, read_table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks personal data in the texts; ``n_chars`` follows."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, by the ranks in the folder ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_texts(docs, path, keep=("doc_id", "lang", "source")).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("personal data masking", personal_data),
    ("byte-pair encoding", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies :data:`STAGES` to the folder's documents, in a new job folder."""
    docs = read_table(spark, folder, "documents")
    root = fresh_job_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Token counts by a two-tier lookup that never shuffles words.

A word here is a run of characters without white space; the tokenizer treats
each one separately, so a text's count is the sum over its words.  Words that
are frequent in the corpus are looked up in a small broadcast table of
lengths.  Any other word is encoded once per worker and kept in its cache.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.llm.arrow import cached_in_worker, map_column
from jobscope.sources.tables import read_table

#: Most entries of the broadcast table.
FREQUENT_WORDS = 50_000
#: A word this common in any one task's input is a candidate for the table.
FREQUENT_SHARE = 2e-5
#: Distinct words a task counts at once before it drops the rare ones.
COUNTED_WORDS = 300_000
#: Entries of each worker's cache before it starts anew, and longest word kept.
CACHE_ENTRIES = 300_000
CACHED_LENGTH = 64

_SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to Python, ordinary characters to the tokenizer
_split = re.compile(r"[^\S\x1c-\x1f]+").split


def words(text: str) -> list[str]:
    """The runs of characters that hold no white space."""
    if any(c in text for c in _SEPARATORS):
        return [w for w in _split(text) if w]
    return text.split()


def frequent_words(df: DataFrame, text: str = "text", limit: int = FREQUENT_WORDS) -> list[str]:
    """The most frequent words of all texts, at most ``limit``.

    Every task counts its own words and passes on only those that make up at
    least :data:`FREQUENT_SHARE` of them.  The choice affects speed alone.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        total = 0
        for batch in batches:
            for value in batch.column(0):
                found = words(value.as_py() or "")
                total += len(found)
                seen.update(found)
                if len(seen) > COUNTED_WORDS:
                    seen = Counter(dict(seen.most_common(COUNTED_WORDS // 4)))
        top = [(w, n) for w, n in seen.items() if n >= max(2, total * FREQUENT_SHARE) and len(w) <= CACHED_LENGTH]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], names=["word", "n"])

    counted = df.select(text).mapInArrow(count, "word string, n bigint")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit)
    return [row.word for row in top.select("word").collect()]


class _Lengths(dict):
    """Numbers of tokens by word; encodes the words it lacks."""

    def __init__(self, tokenizer: str, frequent: dict[str, int]):
        from tokenizers import Tokenizer

        super().__init__(frequent)
        self.frequent = frequent
        self.encode = Tokenizer.from_str(tokenizer).encode

    def __missing__(self, word: str) -> int:
        n = len(self.encode(word, add_special_tokens=False).ids)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHE_ENTRIES + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[word] = n
        return n


def count_tokens(
    df: DataFrame, tokenizer_path: str, text: str = "text", n_tokens: str = "n_tokens", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The ``keep`` columns and the number of tokens of each whole text.

    ``tokenizer_path`` names a tokenizer file whose pre-tokenizer drops white
    space.  No begin, end or other tokens are added; strings of special
    tokens inside a text count as those tokens.  A null or empty text has 0.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_path, encoding="utf-8") as file:
        source = file.read()
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    source = tokenizer.to_str()
    frequent, todo = {}, iter(frequent_words(df, text))
    while part := list(islice(todo, 5_000)):
        frequent |= {w: len(e.ids) for w, e in zip(part, tokenizer.encode_batch(part, add_special_tokens=False))}
    shared = df.sparkSession.sparkContext.broadcast((source, frequent))
    name = f"token lengths {uuid.uuid4()}"

    def start():
        length = cached_in_worker(name, lambda: _Lengths(*shared.value)).__getitem__
        return lambda texts: [pa.array([sum(map(length, words(t.as_py() or ""))) for t in texts], pa.int64())]

    return map_column(df, text, keep, [T.StructField(n_tokens, T.LongType())], start, name)


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None, limit: int = 2048
) -> DataFrame:
    """Tokens and UTF-8 bytes of every document, and whether it exceeds ``limit`` tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    return count_tokens(documents, path, keep=("doc_id", "n_bytes")).withColumn("over_limit", F.col("n_tokens") > limit)

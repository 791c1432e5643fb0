"""Clustering postings by job title and company.

The application advertises a simple model over postings: k-means on job
title and company.  Both are categorical with a vocabulary that grows with
the data, so they are one-hot encoded by feature hashing (``FeatureHasher``)
instead of a label index: no vocabulary is gathered on the driver and
encoding is row-local.  The number of features follows the vocabulary, so
that different values rarely share one.  Years of experience are no feature:
beside 0/1 features they would decide the clusters alone.  Spark ML's k-means
(k-means|| initialisation) trains on the executors; only the k centres live
on the driver.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.experience import min_years

FEATURE_COLUMNS = ("Title", "Company")
#: Most features of a model: each of its centres holds as many numbers.
MOST_FEATURES = 1 << 20


@dataclass(frozen=True)
class PostingModel:
    """A fitted model: the hasher that encodes postings and the k-means."""

    hasher: FeatureHasher
    kmeans: KMeansModel

    def features(self, postings: DataFrame) -> DataFrame:
        return self.hasher.transform(with_model_inputs(postings))

    def assign(self, postings: DataFrame) -> DataFrame:
        """Postings with ``min_years`` and ``cluster``, the nearest centre."""
        out = self.kmeans.transform(self.features(postings))
        return out.drop("features").withColumn("cluster", F.col("cluster").cast("int"))

    def cluster_sizes(self, postings: DataFrame) -> DataFrame:
        return self.assign(postings).groupBy("cluster").agg(F.count(F.lit(1)).alias("postings"))

    def save(self, folder: str) -> None:
        """Saves the hasher and the k-means model under ``folder`` (new)."""
        self.hasher.save(posixpath.join(folder, "hasher"))
        self.kmeans.save(posixpath.join(folder, "kmeans"))

    @staticmethod
    def load(folder: str) -> "PostingModel":
        return PostingModel(
            FeatureHasher.load(posixpath.join(folder, "hasher")),
            KMeansModel.load(posixpath.join(folder, "kmeans")),
        )


def with_model_inputs(postings: DataFrame, years: str = "YearsExp") -> DataFrame:
    return postings.withColumn("min_years", F.coalesce(min_years(years), F.lit(0)).cast("double"))


def fit_posting_model(
    postings: DataFrame,
    k: int = 8,
    num_features: int | None = None,
    max_iter: int = 20,
    seed: int = 7,
) -> PostingModel:
    """Fits k-means with at most ``k`` clusters on hashed Title and Company.

    ``num_features`` is by default the power of two from four times the number
    of titles and companies on, up to :data:`MOST_FEATURES`.  Runs Spark jobs
    (the training passes).
    """
    if num_features is None:
        sizes = postings.agg(*[F.approx_count_distinct(c) for c in FEATURE_COLUMNS]).first()
        num_features = min(MOST_FEATURES, 1 << max(8, (4 * sum(sizes)).bit_length()))
    hasher = FeatureHasher(
        inputCols=list(FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=num_features,
        categoricalCols=list(FEATURE_COLUMNS),
    )
    # The row solver reads sparse features as they are, and allows fewer distinct postings than k.
    kmeans = KMeans(
        solver="row", k=k, maxIter=max_iter, seed=seed, featuresCol="features", predictionCol="cluster"
    )
    model = kmeans.fit(hasher.transform(with_model_inputs(postings)))
    return PostingModel(hasher, model)


def profile_clusters(assigned: DataFrame, columns: tuple[str, ...] = ("Title", "Company", "Level"), k: int = 5) -> DataFrame:
    """The ``k`` most common values of each column in each cluster.

    One row per ``cluster``, ``column_name`` and ``rank`` (from 1): the
    cluster's ``size``, the ``value`` and ``n``, its postings in the cluster.
    Ties go by value.
    """
    named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    counts = assigned.select("cluster", F.inline(named)).groupBy("cluster", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("cluster", "column_name")
    ranked = counts.withColumn("rank", F.row_number().over(group.orderBy(F.desc("n"), "value"))).where(F.col("rank") <= k)
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return ranked.join(sizes, "cluster").select("cluster", "size", "column_name", "rank", "value", "n")

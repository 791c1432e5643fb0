"""The posting model: every posting goes to its nearest centre, on the rows
it was trained on and on held-out rows."""

import numpy as np

from sample_data import data_dir
from jobscope.operators.cleaning import clean_rows
from jobscope.operators.model import fit_posting_model
from jobscope.sources import read_postings


def _check_nearest(model, rows_df):
    feats = model.features(rows_df).select("features").collect()
    assigned = [r.cluster for r in model.assign(rows_df).select("cluster").collect()]
    centres = np.array(model.kmeans.clusterCenters())
    for f, c in zip(feats, assigned):
        d = ((centres - f.features.toArray()) ** 2).sum(axis=1)
        assert d[c] <= d.min() + 1e-9


def test_assignments_are_nearest_centres(spark):
    clean = clean_rows(read_postings(spark, data_dir("sf0.001"))).orderBy("Title", "Company", "Skills")
    train, held_out = clean.randomSplit([0.8, 0.2], seed=3)
    model = fit_posting_model(train, k=4, num_features=256, max_iter=10)
    assert len(model.kmeans.clusterCenters()) == 4
    _check_nearest(model, held_out)
    _check_nearest(model, train.limit(200))


def test_every_clean_posting_gets_a_cluster(spark):
    clean = clean_rows(read_postings(spark, data_dir("odd")))
    model = fit_posting_model(clean, k=3, num_features=128, max_iter=5)
    out = model.assign(clean)
    assert out.count() == clean.count()
    assert out.where("cluster IS NULL").count() == 0
    assert model.cluster_sizes(clean).agg({"postings": "sum"}).first()[0] == clean.count()


def test_saved_model_assigns_the_same_clusters(spark, scratch):
    import os

    from jobscope.operators.model import PostingModel

    clean = clean_rows(read_postings(spark, data_dir("sf0.001")))
    model = fit_posting_model(clean, k=3, num_features=64, max_iter=5)
    folder = os.path.join(scratch, "model")
    model.save(folder)
    again = PostingModel.load(folder)
    key = ["Title", "Company", "Location", "Type", "Level", "YearsExp", "Country", "Skills"]
    a = sorted(tuple(r) for r in model.assign(clean).select(*key, "cluster").collect())
    b = sorted(tuple(r) for r in again.assign(clean).select(*key, "cluster").collect())
    assert a == b


def test_titles_and_companies_decide_the_clusters(spark):
    from jobscope.operators.model import profile_clusters

    sorts = [("Nurse", "Clinic"), ("Welder", "Yard")]
    years = ["0 years", "3-5 years", "12 years", "2000000000 years"]
    rows = [(*sorts[i % 2], "Senior", years[i // 2 % 4]) for i in range(40)]
    postings = spark.createDataFrame(rows, "Title string, Company string, Level string, YearsExp string")
    assigned = fit_posting_model(postings).assign(postings)
    found = {(r.Title, r.cluster) for r in assigned.select("Title", "cluster").distinct().collect()}
    assert len(found) == len({cluster for _, cluster in found}) == 2
    profile = [tuple(r)[1:] for r in profile_clusters(assigned).collect()]
    values = ["Nurse", "Welder"], ["Clinic", "Yard"], ["Senior", "Senior"]
    assert sorted(profile) == sorted((20, c, 1, v, 20) for c, vs in zip(("Title", "Company", "Level"), values) for v in vs)

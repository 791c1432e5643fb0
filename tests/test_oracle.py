"""Each named job against the DuckDB statement beside it."""

import pytest

from compare import rows_of, same_rows
from sample_data import data_dir
from jobscope.plans import feed, postings
from jobscope.streaming import feed_streams


def _pairs(module):
    out = []
    for name in dir(module):
        if name.endswith("_SQL") and not name.startswith("_"):
            fn = getattr(module, name[: -len("_SQL")].lower(), None)
            if callable(fn):
                out.append((module.__name__.rsplit(".", 1)[-1], fn, getattr(module, name)))
    return out


JOBS = _pairs(postings) + _pairs(feed) + _pairs(feed_streams)


def test_every_job_has_a_statement():
    names = {fn.__name__ for _, fn, _ in JOBS}
    assert {"jobs_per_company", "summary_stats", "skill_pair_counts", "current_postings"} <= names
    assert len(JOBS) >= 60


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,fn,sql", JOBS, ids=[f"{m}.{f.__name__}" for m, f, _ in JOBS])
def test_job_matches_sql(spark, duck, sample, module, fn, sql):
    folder = data_dir(sample)
    got = rows_of(fn(spark, folder).collect())
    expected = rows_of(duck(folder).sql(sql).fetchall())
    assert same_rows(got, expected, ordered=False) is None

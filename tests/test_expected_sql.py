"""Every job with expected-result SQL matches it on the sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from pitchweave.plans import effects, effects_sql, feed, feed_sql, modeling, modeling_sql, sampling, study, study_sql

MODULES = ((study, study_sql), (modeling, modeling_sql), (feed, feed_sql), (effects, effects_sql), (sampling, None))


def _cases():
    for jobs, sqls in MODULES:
        if sqls is None:
            continue
        for const in sorted(dir(sqls)):
            if const.endswith("_SQL") and not const.startswith("_"):
                name = const[: -len("_SQL")].lower()
                if hasattr(jobs, name):
                    yield pytest.param(getattr(jobs, name), getattr(sqls, const), id=name)


@pytest.fixture(scope="module")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job, sql", list(_cases()))
def test_job_matches_expected_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)

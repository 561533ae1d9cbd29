"""The jobs on the odd tables: NULLs, repeated rows, repeated keys and conflicting copies.

Every job with expected-result SQL matches it there too, except the job that writes the
central sequences table, which must refuse pitch keys whose copies disagree.
"""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from compare import assert_same, duck
from pitchweave.plans import study
from test_expected_sql import _cases

REFUSES_CONFLICTS = {"extended_pa_sequences"}


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def con(odd):
    return duck(odd)


@pytest.mark.parametrize("job, sql", [c for c in _cases() if c.id not in REFUSES_CONFLICTS])
def test_job_matches_expected_sql_on_odd_tables(spark, odd, con, job, sql):
    assert_same(job(spark, odd), con, sql)


def test_sequences_table_refuses_conflicting_copies(spark, odd):
    with pytest.raises(PySparkException, match="conflicting rows share a pitch key"):
        study.extended_pa_sequences(spark, odd).collect()

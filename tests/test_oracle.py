"""Each job with an independent SQL statement must return the same rows as that statement."""

import pytest

from memberflow.catalog import JOBS
from memberflow.operators.chapters import DirectoryError
from memberflow.plans.chapters import chapter_directory_violations
from memberflow.plans.sql import available, sql_text
from tests.conftest import sf_dir
from tests.oracle import assert_same

WITH_SQL = [name for name in available() if name in JOBS]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql(spark, name, folder):
    tables = sf_dir(folder)
    try:
        result = JOBS[name](spark, tables)
    except DirectoryError:
        # Jobs that credit chapters refuse to run on a broken directory; that must be a real violation.
        assert chapter_directory_violations(spark, tables).count() > 0
        return
    assert_same(result, tables, sql_text(name))

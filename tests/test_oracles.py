"""Every query with reference SQL matches DuckDB on the same tables, on the
regular small tables and on the copy with nulls, repeats and odd keys."""

from __future__ import annotations

import os

import pytest

from gridlake import jobs
from gridlake.oracles import ORACLES
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data

FOLDERS = [f for f in os.environ.get("ORACLE_FOLDERS", "sf0.001,odd").split(",") if os.path.isdir(data(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, name, folder):
    root = data(folder)
    df = getattr(jobs, name)(spark, root)
    got = spark_rows(df)
    want = duck_rows(root, ORACLES[name], df.columns)
    problems = diff(got, want)
    assert not problems, f"{name} on {folder}:\n" + "\n".join(problems)

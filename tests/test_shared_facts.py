"""Checkpointing the shared price and generation facts must not change results."""

from __future__ import annotations

import pytest

from gridlake import jobs
from tests.compare import diff, spark_rows
from tests.conftest import data


@pytest.mark.parametrize("name", ["lag_features", "fct_ml_features"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shared_facts_match_plain_lineage(spark, name, folder):
    root = data(folder)
    plain = getattr(jobs.Model(spark, root), name)
    shared = getattr(jobs.Model(spark, root).share_facts(), name)
    assert shared.columns == plain.columns
    got, want = spark_rows(shared), spark_rows(plain)
    assert len(got) == len(want)
    assert diff(got, want) == []

"""The one-aggregation generation fact equals pivoting the current values."""

from __future__ import annotations

import pytest

from gridlake.operators import marts, revisions, staging
from gridlake.sources.tables import Tables
from tests.compare import diff, spark_rows
from tests.conftest import data


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fused_generation_fact_matches_two_step(spark, folder):
    readings = Tables(spark, data(folder)).market_readings
    two_step = marts.fct_energy_generation(staging.stg_generation(revisions.upsert_revisions(readings)))
    fused = marts.fct_energy_generation_from_readings(readings)
    assert fused.columns == two_step.columns
    got, want = spark_rows(fused), spark_rows(two_step)
    assert len(got) == len(want) > 0
    assert diff(got, want) == []

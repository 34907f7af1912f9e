"""Row-level validation of the landed tables with a quarantine split.

Each stored row is checked against every rule at once; a row breaking k
rules yields k quarantine rows (copies of a repeated row count each time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake import catalog


def _flagged(rows: DataFrame, columns: list[str], checks: list[tuple[str, object]]) -> DataFrame:
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull())
    return rows.select(*columns, reasons.alias("reasons"))


def quarantine(flagged: DataFrame) -> DataFrame:
    """One row per stored row and broken rule."""
    signal = "signal" if "signal" in flagged.columns else "signal_type"
    order = ["timestamp", "signal", "region"] if signal == "signal" else ["timestamp", "region", "signal_type"]
    return flagged.select(*order, "ingest_seq", "value", F.explode("reasons").alias("reason"))


def valid(flagged: DataFrame) -> DataFrame:
    """The rows that break no rule, unchanged."""
    return flagged.where(F.size("reasons") == 0).drop("reasons")


def flag_market_rows(readings: DataFrame, signal_catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """market_readings with the ``reasons`` why a row is bad, none for a valid one.

    Rules: nan_value, off_hour, unknown_signal, unit_mismatch, bad_region,
    negative_value (generation and total consumption)."""
    cat = signal_catalog.select(
        F.col("signal").alias("__sig"), F.col("unit").alias("__cat_unit"), F.col("kind").alias("__kind"))
    known = areas.select(F.col("area_code").alias("__area")).distinct()
    rows = (readings.join(cat, readings["signal"] == cat["__sig"], "left")
            .join(known, readings["region"] == known["__area"], "left"))
    is_price = F.coalesce(F.col("__kind") == "price", F.lit(False))
    in_price_region = F.col("region") == catalog.PRICE_REGION
    checks = [
        ("nan_value", F.isnan("value")),
        ("off_hour", F.col("timestamp") != F.date_trunc("hour", "timestamp")),
        ("unknown_signal", F.col("__sig").isNull()),
        ("unit_mismatch", F.col("__sig").isNotNull() & ~F.col("unit").eqNullSafe(F.col("__cat_unit"))),
        ("bad_region", (F.col("__area").isNull() & ~in_price_region)
         | (is_price & ~in_price_region) | (~is_price & in_price_region)),
        ("negative_value", (F.col("value") < 0) & ~F.isnan("value")
         & ((F.col("__kind") == "generation") | (F.col("signal") == "TOTAL_CONSUMPTION"))),
    ]
    return _flagged(rows, readings.columns, checks)


def flag_weather_rows(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """weather_readings with the ``reasons`` why a row is bad, none for a valid one.

    Rules: nan_value, unknown_location, unknown_variable, missing_unit,
    unit_mismatch, out_of_range (physical ranges per variable)."""
    known = sites.select(F.col("location").alias("__loc")).distinct()
    rows = readings.join(known, readings["region"] == known["__loc"], "left")
    var = F.col("signal_type")
    expected_unit = None
    for v, u in catalog.WEATHER_UNIT_OF.items():
        expected_unit = F.when(var == v, u) if expected_unit is None else expected_unit.when(var == v, u)
    real = F.col("value").isNotNull() & ~F.isnan("value")
    out_of_range = None
    for v, (lo, hi) in catalog.WEATHER_RANGES.items():
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (F.col("value") < lo)
        if hi is not None:
            bad = bad | (F.col("value") > hi)
        term = (var == v) & bad
        out_of_range = term if out_of_range is None else (out_of_range | term)
    checks = [
        ("nan_value", F.isnan("value")),
        ("unknown_location", F.col("__loc").isNull()),
        ("unknown_variable", ~var.isin(catalog.WEATHER_VARIABLES)),
        ("missing_unit", F.col("unit").isNull()),
        ("unit_mismatch", F.col("unit").isNotNull() & var.isin(catalog.WEATHER_VARIABLES)
         & (F.col("unit") != expected_unit)),
        ("out_of_range", real & out_of_range),
    ]
    return _flagged(rows, readings.columns, checks)

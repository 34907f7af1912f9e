"""Tolerant value parsing and time conversions, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tolerant_double(c) -> Column:
    """Text to DOUBLE: a finite decimal number reads as its value; null,
    NaN, infinities and any other text read as null."""
    c = _col(c)
    text = F.trim(c)
    parsed = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(parsed) & (F.abs(parsed) < F.lit(float("inf"))), parsed)


def nan_to_null(c) -> Column:
    """NaN is a missing value: map it to null so aggregates skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def epoch_ms_to_ts(c) -> Column:
    """Epoch milliseconds to a UTC instant."""
    return F.timestamp_millis(_col(c))


def ts_to_epoch_ms(c) -> Column:
    """A UTC instant to epoch milliseconds."""
    return F.unix_millis(_col(c))


def iso_hour_to_ts(c) -> Column:
    """A zoneless ``yyyy-MM-ddTHH:mm`` read as UTC; malformed text gives null."""
    return F.try_to_timestamp(_col(c), F.lit("yyyy-MM-dd'T'HH:mm"))


def epoch_seconds(c) -> Column:
    """Seconds since the epoch, the ordering key of time-range windows."""
    return F.unix_seconds(_col(c))


def hours_between(later, earlier) -> Column:
    """(later - earlier) in hours, fractional."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def sum_or_null(*cols) -> Column:
    """Row-wise sum skipping nulls; null when every term is null.

    Terms are added left to right, so the result does not depend on row
    order anywhere."""
    cols = [_col(c) for c in cols]
    total = None
    for c in cols:
        term = F.coalesce(c, F.lit(0.0))
        total = term if total is None else total + term
    any_present = None
    for c in cols:
        any_present = c.isNotNull() if any_present is None else (any_present | c.isNotNull())
    return F.when(any_present, total)


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator, null when the denominator is null or zero."""
    d = _col(denominator)
    return F.when(d != 0, _col(numerator) / d)

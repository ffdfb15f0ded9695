"""Derived columns: amount bands, risk tiers, label names, calendar fields and distances.

Thresholds are keyword arguments whose defaults are the report's published cut points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper edges (exclusive) of the report's amount bands, lowest first.
AMOUNT_BAND_EDGES = (10, 50, 100, 500)

# Risk tiers of a fraud rate in percent: above HIGH is HIGH, above MEDIUM is MEDIUM, else LOW.
RISK_HIGH_ABOVE = 1.0
RISK_MEDIUM_ABOVE = 0.4

# Late-evening hours highlighted on the hourly chart.
HIGHLIGHT_HOURS = (22, 23)

# City population bands: upper edges (exclusive) and labels.
POPULATION_BAND_EDGES = (1_000, 10_000, 100_000, 1_000_000)
POPULATION_BAND_LABELS = ("under_1k", "1k_10k", "10k_100k", "100k_1m", "1m_plus")

# Card holder age bands in whole years: upper edges (exclusive) and labels.
AGE_BAND_EDGES = (25, 35, 50, 65)
AGE_BAND_LABELS = ("under_25", "25_34", "35_49", "50_64", "65_plus")

# Customer tenure bands in days: upper edges (exclusive) and labels, after 'before_open'.
TENURE_BAND_EDGES = (90, 365, 1826)
TENURE_BAND_LABELS = ("under_90d", "90d_1y", "1y_5y", "5y_plus")

EARTH_RADIUS_KM = 6371.0
SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def banded(value: Column | str, edges: Sequence[float], labels: Sequence[object]) -> Column:
    """Label of the band holding ``value``; each band includes its lower edge. NULL stays NULL."""
    v = _col(value)
    expr = F.when(v.isNull(), F.lit(None))
    for edge, label in zip(edges, labels):
        expr = expr.when(v < edge, F.lit(label))
    return expr.otherwise(F.lit(labels[len(edges)]))


def band_labels(edges: Sequence[float]) -> list[str]:
    """Names of the amount bands between ``edges``, for example ``$10-$50``."""
    shown = [f"${edge:g}" for edge in edges]
    return [f"Under {shown[0]}", *[f"{low}-{high}" for low, high in zip(shown[:-1], shown[1:])], f"Over {shown[-1]}"]


def amount_band(amount: Column | str, edges: Sequence[float] = AMOUNT_BAND_EDGES,
                labels: Sequence[str] | None = None) -> Column:
    """Report band label of an amount; labels follow from the edges unless given."""
    return banded(amount, edges, labels or band_labels(edges))


def amount_band_order(amount: Column | str, edges: Sequence[float] = AMOUNT_BAND_EDGES) -> Column:
    """Position 1..len(edges)+1 of an amount's band, for sorting bands numerically."""
    return banded(amount, edges, list(range(1, len(edges) + 2))).cast("int")


def risk_level(rate_percent: Column | str, high: float = RISK_HIGH_ABOVE,
               medium: float = RISK_MEDIUM_ABOVE) -> Column:
    """HIGH, MEDIUM or LOW for a fraud rate in percent; both cuts are strict."""
    r = _col(rate_percent)
    return F.when(r > high, "HIGH").when(r > medium, "MEDIUM").otherwise("LOW")


def label_name(is_fraud: Column | str) -> Column:
    """``Fraudulent`` for label 1, ``Legitimate`` for anything else."""
    return F.when(_col(is_fraud) == 1, "Fraudulent").otherwise("Legitimate")


def utc_date(unix_time: Column | str) -> Column:
    """Calendar date in UTC of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(unix_time) / SECONDS_PER_DAY).cast("int"))


def utc_hour(unix_time: Column | str) -> Column:
    """Hour 0-23 in UTC of epoch seconds."""
    return (F.pmod(_col(unix_time), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def iso_weekday(date: Column | str) -> Column:
    """Day of week of a date, 1 for Monday through 7 for Sunday."""
    return (F.weekday(_col(date)) + 1).cast("int")


def floor_seconds(unix_time: Column | str, width: int) -> Column:
    """Start of the aligned ``width``-second span holding epoch seconds, as a timestamp."""
    t = _col(unix_time)
    return F.timestamp_seconds(t - F.pmod(t, F.lit(width)))


def whole_years_between(start: Column | str, end: Column | str) -> Column:
    """Completed years from date ``start`` to date ``end`` (age on ``end`` of someone born on ``start``)."""
    s, e = _col(start), _col(end)
    before_anniversary = (F.month(e) < F.month(s)) | (
        (F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s)))
    return F.year(e) - F.year(s) - F.when(before_anniversary, 1).otherwise(0)


def age_band(age_years: Column | str) -> Column:
    """Age band label; ``unknown`` when the age is NULL."""
    return F.coalesce(banded(age_years, AGE_BAND_EDGES, AGE_BAND_LABELS), F.lit("unknown"))


def population_band(city_pop: Column | str) -> Column:
    """City population band label; ``unknown`` when the population is NULL."""
    return F.coalesce(banded(city_pop, POPULATION_BAND_EDGES, POPULATION_BAND_LABELS),
                      F.lit("unknown"))


def tenure_band(tenure_days: Column | str) -> Column:
    """Customer tenure band; ``before_open`` for payments before the account opened."""
    d = _col(tenure_days)
    return F.when(d < 0, "before_open").otherwise(banded(d, TENURE_BAND_EDGES, TENURE_BAND_LABELS))


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str,
                 lon2: Column | str, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(a))

"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("card_txns", "fraud_reports", "chargebacks", "cardholders", "merchants")


def normalize(value, places: int = 6):
    """A value comparable across engines: floats rounded, aware times as UTC, lists as tuples."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, places)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, places) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def as_bag(rows) -> list:
    """Rows as an order-free, normalized list."""
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=_key)


def as_list(rows) -> list:
    """Rows in their order, normalized."""
    return [tuple(normalize(v) for v in r) for r in rows]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con

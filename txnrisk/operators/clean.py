"""Cleaning: bind the feed's columns by name, convert text to types, validate and sample.

A feed row is *valid* when its amount text is a finite number strictly between 0 and 10000,
its category and state are present and its label is numeric. Valid rows carry the canonical
column names the profiles read. Invalid rows are never silently lost: ``invalid_reason``
names the first rule a row breaks, so valid and quarantined rows partition the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.functions.parse import parse_label, parse_number, with_columns_once

MIN_AMOUNT = 0
MAX_AMOUNT = 10000

# Canonical names of the cleaned table, in order, with the feed column each one reads.
CANONICAL_SOURCES = (
    ("trans_num", "trans_num"),
    ("transaction_time", "trans_date_trans_time"),
    ("merchant_category", "category"),
    ("amount", "amt"),
    ("first_name", "first"),
    ("last_name", "last"),
    ("gender", "gender"),
    ("city", "city"),
    ("state", "state"),
    ("latitude", "lat"),
    ("longitude", "long"),
    ("city_population", "city_pop"),
    ("job", "job"),
    ("is_fraud", "is_fraud"),
)
CANONICAL_COLUMNS = tuple(name for name, _ in CANONICAL_SOURCES)

# Reasons of the validation rules, in the order they are checked.
INVALID_REASONS = ("amount_unreadable", "amount_out_of_range", "category_missing",
                   "state_missing", "label_missing")


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def _as_double(df: DataFrame, name: str) -> Column:
    return parse_number(name) if _is_text(df, name) else F.col(name).cast("double")


def _as_int(df: DataFrame, name: str) -> Column:
    value = parse_number(name) if _is_text(df, name) else F.col(name)
    return value.try_cast("int")


def canonicalize(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the canonical columns by feed name and convert them; no row is dropped.

    ``amount`` and ``is_fraud`` are read from text, becoming NULL when unreadable. Coordinates
    and population are read from text too when the feed delivers them as text (CSV landing
    files). Extra feed columns are ignored unless named in ``keep``; a missing required
    column fails analysis.
    """
    parsed = with_columns_once(raw, {"_amount": parse_number("amt"),
                                     "_label": parse_label("is_fraud")})
    converters = {
        "amount": F.col("_amount"),
        "latitude": _as_double(raw, "lat"),
        "longitude": _as_double(raw, "long"),
        "city_population": _as_int(raw, "city_pop"),
        "is_fraud": F.col("_label"),
    }
    columns = [converters.get(name, F.col(source)).alias(name)
               for name, source in CANONICAL_SOURCES]
    return parsed.select(*columns, *[F.col(k) for k in keep if k not in CANONICAL_COLUMNS])


def valid_condition(min_amount: float = MIN_AMOUNT, max_amount: float = MAX_AMOUNT) -> Column:
    """Validity of a canonical row: amount strictly inside the bounds, key fields present."""
    amount = F.col("amount")
    return (amount.isNotNull() & (amount > min_amount) & (amount < max_amount)
            & F.col("merchant_category").isNotNull() & F.col("state").isNotNull()
            & F.col("is_fraud").isNotNull())


def filter_valid(df: DataFrame, min_amount: float = MIN_AMOUNT,
                 max_amount: float = MAX_AMOUNT) -> DataFrame:
    """Canonical rows that pass validation."""
    return df.where(valid_condition(min_amount, max_amount))


def clean_transactions(raw: DataFrame, keep: Sequence[str] = (), min_amount: float = MIN_AMOUNT,
                       max_amount: float = MAX_AMOUNT) -> DataFrame:
    """Valid feed rows under canonical names; every delivered copy is kept."""
    return filter_valid(canonicalize(raw, keep), min_amount, max_amount)


def invalid_reason(min_amount: float = MIN_AMOUNT, max_amount: float = MAX_AMOUNT) -> Column:
    """First validation rule a raw feed row breaks, or NULL for a valid row."""
    amount = parse_number("amt")
    return (F.when(amount.isNull(), INVALID_REASONS[0])
            .when(~((amount > min_amount) & (amount < max_amount)), INVALID_REASONS[1])
            .when(F.col("category").isNull(), INVALID_REASONS[2])
            .when(F.col("state").isNull(), INVALID_REASONS[3])
            .when(parse_label("is_fraud").isNull(), INVALID_REASONS[4]))


def quarantine(raw: DataFrame) -> DataFrame:
    """Invalid feed rows with the first rule each breaks; copies are listed separately."""
    return (raw.select("trans_num", "ingest_ts", "source_file", "amt",
                       invalid_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def invalid_reason_counts(raw: DataFrame) -> DataFrame:
    """Feed rows and distinct transaction ids per first failing rule, ``valid`` included.

    The distinct count runs in two steps, first by (reason, trans_num) and then by reason,
    so the large ``valid`` group is spread over every task instead of landing in one.
    """
    per_id = (raw.select(F.coalesce(invalid_reason(), F.lit("valid")).alias("reason"),
                         "trans_num")
              .groupBy("reason", "trans_num").agg(F.count(F.lit(1)).alias("rows")))
    return per_id.groupBy("reason").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.count("trans_num").alias("distinct_trans_num"))


def sample_transactions(txns: DataFrame, fraction: float | None = None, seed: int = 42,
                        key: str | None = None) -> DataFrame:
    """Sample without replacement; ``None`` keeps every row, 0 keeps none.

    Without ``key`` each row is kept independently with probability ``fraction``, and which
    rows are kept depends on the partitioning. With ``key`` the choice is a hash of that
    column (``sample_keyed``): repeatable, and rows sharing a key go together.
    """
    if fraction is None:
        return txns
    if key is not None:
        return sample_keyed(txns, fraction, seed, key)
    return txns.sample(withReplacement=False, fraction=float(fraction), seed=seed)


def keyed_sample_condition(key: Column | str, fraction: float, seed: int = 42) -> Column:
    """True when the first 8 hex digits of md5('<seed>:' || key) fall below fraction * 2^32."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return bucket < F.lit(int(fraction * 2 ** 32))


def sample_keyed(txns: DataFrame, fraction: float, seed: int = 42,
                 key: str = "trans_num") -> DataFrame:
    """Repeatable sample chosen by a hash of ``key``: independent of partitioning, and all
    rows sharing a key are kept or dropped together."""
    return txns.where(keyed_sample_condition(key, fraction, seed))

"""Pick or drop rows by id without shuffling their texts, and hand rows to Python in bounded batches.

The ids are first put into a bitmap of fixed size, which every task gets. Most rows are
decided by it at once. Only rows whose bit is set, rightly or by chance, go on to an exact
join. With more ids than bits the bitmap decides less and the join more; results stay exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Spark's setting for the size of a batch that goes to a Python task, and the size used where it is unset.
_BATCH_BYTES_KEY, _BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20
_FILTER_BITS = 1 << 24
_BITMAP_BITS = 1 << 15  # of one binary value, as Spark's bitmap functions use


def map_batches(rows: DataFrame, function: Callable, schema) -> DataFrame:
    """``rows.mapInArrow(function, schema)`` with batches of about 8 MB, to bound the memory of executors.

    Spark has no such setting for one call, so the session keeps it. A size that the session
    has already set stays as it is.
    """
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_BYTES_KEY, None) is None:
        conf.set(_BATCH_BYTES_KEY, _BATCH_BYTES)
    return rows.mapInArrow(function, schema)


def _marked(docs: DataFrame, ids: DataFrame, by: str) -> tuple[DataFrame, str]:
    """``docs`` with a boolean column that is false where ``by`` is surely not among ``ids``."""
    mark = next(name for n in range(len(docs.columns) + 1) if (name := f"_may_be_listed{n}") not in docs.columns)
    place = F.pmod(F.xxhash64(by), F.lit(_FILTER_BITS))
    bitmaps = (ids.select((place / _BITMAP_BITS).cast("int").alias(f"{mark}_map"), (place % _BITMAP_BITS).alias("bit"))
               .groupBy(f"{mark}_map").agg(F.expr("bitmap_construct_agg(bit)").alias(f"{mark}_bits")))
    byte = F.substring(F.col(f"{mark}_bits"), (place % _BITMAP_BITS / 8).cast("int") + 1, F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1
    return (docs.withColumn(f"{mark}_map", (place / _BITMAP_BITS).cast("int"))
            .join(F.broadcast(bitmaps), f"{mark}_map", "left")
            .withColumn(mark, F.coalesce(is_set, F.lit(False)) & F.col(by).isNotNull())
            .drop(f"{mark}_map", f"{mark}_bits"), mark)


def rows_with(docs: DataFrame, ids: DataFrame, by: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose ``by`` occurs in ``ids``; each once, however often it is listed."""
    marked, mark = _marked(docs, ids, by)
    return marked.where(mark).select(*docs.columns).join(ids.select(by), by, "left_semi").select(*docs.columns)


def rows_beside(docs: DataFrame, found: DataFrame, by: str) -> DataFrame:
    """Rows of ``docs`` whose ``by`` occurs in ``found``, with the other columns that ``found`` has for it."""
    marked, mark = _marked(docs, found, by)
    return marked.where(mark).select(*docs.columns).join(found, by)


def rows_without(docs: DataFrame, ids: DataFrame, by: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose ``by`` doesn't occur in ``ids``; rows where it is null stay."""
    marked, mark = _marked(docs, ids, by)
    listed = marked.where(mark).select(*docs.columns)
    return marked.where(~F.col(mark)).select(*docs.columns).union(
        listed.join(ids.select(by), by, "left_anti").select(*docs.columns))

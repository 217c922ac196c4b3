"""One row per resource id.

Exports repeat rows: exact copies of a resource, and for patients also later
versions of the same id. Every projection of the document job first reduces
a table to one row per id, keeping the row with the highest numeric
``meta.versionId``; between equal versions the latest ``meta.lastUpdated``,
then the most complete row (most non-null columns), then a content hash, so
the choice never depends on partitioning.

The reduction is a ``groupBy(id)`` with ``max_by``, which Spark computes
partially before the shuffle, so a heavily repeated id is combined map-side.
Tables whose repeated ids only ever hold identical copies (every export but
the patients) take the cheaper ``dropDuplicates`` path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version_number(meta: Column | str = "meta") -> Column:
    """``meta.versionId`` as a number; null when it is missing or not numeric."""
    m = F.col(meta) if isinstance(meta, str) else meta
    return m["versionId"].try_cast("bigint")


def completeness(cols: list[str]) -> Column:
    """The number of non-null values among ``cols``."""
    return sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))


def latest_per_id(df: DataFrame, key: str = "id", copies: bool = False) -> DataFrame:
    """Keep one row per ``key``: the one with the highest version, as described above.

    Rows with equal content collapse; the column order is kept. With
    ``copies`` the table is known to repeat only identical rows under an id,
    so any row will do and a plain ``dropDuplicates`` (cheaper than ordering
    whole rows) is used.
    """
    cols = df.columns
    if copies:
        return df.dropDuplicates([key])
    others = [c for c in cols if c != key]
    if not others:
        return df.dropDuplicates([key])
    if "meta" in cols:
        order = F.struct(
            version_number("meta").alias("v"),
            F.col("meta")["lastUpdated"].alias("t"),
            completeness([c for c in others if c != "meta"]).alias("c"),
            F.xxhash64(*[F.col(c) for c in others]).alias("h"),
        )
    else:
        order = F.xxhash64(*[F.col(c) for c in others])
    packed = F.struct(*[F.col(c) for c in others])
    return (
        df.groupBy(key)
        .agg(F.max_by(packed, order).alias("_row"))
        .select(F.col(key), *[F.col("_row")[c].alias(c) for c in others])
        .select(*cols)
    )

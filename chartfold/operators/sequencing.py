"""Ordered numbering inside groups that may be very large.

``row_number`` and ``lag`` over a window partitioned by a group key put each
group in one task. When one patient holds a large share of all records that
task becomes the bottleneck, so :func:`sequence_within` splits every group
into ordered buckets: rows are numbered inside their bucket, bucket sizes are
summed over the (much smaller) table of buckets, and the two are combined.
The bucket columns must be a coarsening of the order: sorting rows by the
order must also sort them by bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_within(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    buckets: Sequence[Column],
    carry: Sequence[str],
    seq_name: str = "seq",
) -> DataFrame:
    """Number rows 1, 2, ... per ``group`` by ``order`` and attach the previous row's ``carry`` columns.

    The previous row's values come back as ``previous_<name>`` columns, null
    for the first row of a group. ``order`` must be a total order inside each
    group (end it with a unique column).
    """
    order_key = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)])
    bucket_key = F.struct(*[c.alias(f"b{i}") for i, c in enumerate(buckets)])
    carried = F.struct(*[F.col(c).alias(c) for c in carry])
    rows = df.withColumn("_bucket", bucket_key).withColumn("_order", order_key).withColumn("_carry", carried)

    in_bucket = Window.partitionBy(group, "_bucket").orderBy("_order")
    rows = rows.withColumn("_local", F.row_number().over(in_bucket)).withColumn(
        "_prev_local", F.lag("_carry").over(in_bucket)
    )

    per_bucket = rows.groupBy(group, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by("_carry", "_order").alias("_last")
    )
    across = Window.partitionBy(group).orderBy("_bucket")
    per_bucket = per_bucket.select(
        group,
        "_bucket",
        F.coalesce(
            F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lag("_last").over(across).alias("_prev_bucket"),
    )

    joined = rows.join(per_bucket, [group, "_bucket"], "inner")
    previous = F.when(F.col("_local") == 1, F.col("_prev_bucket")).otherwise(F.col("_prev_local"))
    out = joined.withColumn(seq_name, (F.col("_offset") + F.col("_local")).cast("int"))
    for c in carry:
        out = out.withColumn(f"previous_{c}", previous[c])
    return out.drop("_bucket", "_order", "_carry", "_local", "_prev_local", "_offset", "_prev_bucket")

"""Every version of each patient, with the time in which it was the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartfold.operators.dedup import version_number


def patient_history(*sources: DataFrame) -> DataFrame:
    """``id, version_id, valid_from, valid_to, is_current, active, organization_id``: one row per patient and version.

    ``sources`` hold patient resources (``id, meta, active,
    managingOrganization``): all rows of the table, later exports and so on. A
    version counts once, however many rows bear it. It starts with its earliest
    ``meta.lastUpdated`` and ends where the next higher version starts; times that
    contradict the numbers stay as they are. ``active`` and ``organization_id`` come
    from its latest row. Rows without an id or a numeric version are left out.

    The versions are gathered by partial aggregation, so copies cost no shuffle.
    """
    found = None
    for source in sources:
        rows = source.select(
            "id", version_number("meta").alias("version_id"), F.col("meta")["lastUpdated"].alias("updated"),
            "active", F.col("managingOrganization")["id"].alias("organization_id"),
        )
        found = rows if found is None else found.unionByName(rows)
    latest = F.max_by(F.struct("active", "organization_id"), F.struct(F.col("updated"), F.xxhash64("active", "organization_id")))
    versions = (
        found.where("id is not null and version_id is not null")
        .groupBy("id", "version_id")
        .agg(F.min("updated").alias("valid_from"), latest.alias("latest"))
    )
    later = Window.partitionBy("id").orderBy("version_id")
    return versions.select(
        "id",
        "version_id",
        "valid_from",
        F.lead("valid_from").over(later).alias("valid_to"),
        F.lead("version_id").over(later).isNull().alias("is_current"),
        "latest.active",
        "latest.organization_id",
    )


def patients_as_of(history: DataFrame, moment: str) -> DataFrame:
    """The version of each patient that was current at ``moment``; patients that came later are absent."""
    at = F.to_timestamp(F.lit(moment))
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))

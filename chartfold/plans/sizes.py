"""How large each patient document is as JSON, without building any document.

The text of a document is that of its own fields with every list empty, plus the
texts of the listed records and a comma between each two. So the lengths of the
flat records are added up per patient; no patient's records ever come together in
one row, and a document too large to be built is measured like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.functions.json_text import json_text, row_text
from chartfold.operators.nesting import broadcast_if_small
from chartfold.plans import resources as R
from chartfold.plans.documents import DocumentParts


def _empty() -> Column:
    return F.array().cast("array<string>")


def _length(text: Column) -> Column:
    return F.octet_length(text).cast("bigint")


def _listed(records: DataFrame, key: Column, length: Column) -> DataFrame:
    """``key, listed``: the length of each key's records as the inside of a JSON list."""
    return records.where(key.isNotNull()).groupBy(key.alias("key")).agg((F.sum(length + 1) - 1).alias("listed"))


def _with_lists(owners: DataFrame, lists: list[DataFrame]) -> DataFrame:
    """``owners`` (``id, ..., length``) with the lengths of their lists added."""
    for records in lists:
        joined = owners.join(records, owners["id"] == records["key"], "left")
        owners = joined.withColumn("length", F.col("length") + F.coalesce("listed", F.lit(0))).drop("key", "listed")
    return owners


def _impression_lengths(parts: DocumentParts) -> DataFrame:
    """``id, patient, length`` of every consultation with the records it investigated."""
    assessed = parts.impressions_with_assessor
    items = assessed.select("id", F.explode(F.array_distinct(F.col("iiu")["uri"])).alias("item"))
    whole = assessed.withColumns({"observations": _empty(), "familyMemberHistory": _empty()})
    owners = whole.select("id", F.col("subject")["id"].alias("patient"), _length(row_text(whole)).alias("length"))
    lists = []
    for child, key in ((parts.observations_with_performer, "obs_id"), (parts.family_histories, "fmh_id")):
        lengths = child.select(F.col(key).alias("item"), _length(row_text(child)).alias("child length"))
        lists.append(_listed(items.join(lengths, "item"), F.col("id"), F.col("child length")))
    return _with_lists(owners, lists)


def document_sizes(parts: DocumentParts) -> DataFrame:
    """``id, size_bytes``: the UTF-8 length of each patient document written as one JSON object."""
    rows, organizations = parts.patients, parts.organizations
    known = broadcast_if_small(organizations.select(F.struct("*").alias("organization")), R.DIRECTORY_BROADCAST_ROWS)
    rows = rows.join(known, rows["managingOrganization"]["id"] == known["organization"]["id"], "left")
    lists = ("practitioners", "samples", "specimens", "clinicalImpressions", "serviceRequests", "studies")
    own = json_text(F.struct(*rows.columns, *[_empty().alias(c) for c in lists]))
    owners = rows.select("id", _length(own).alias("length"))

    roles = parts.patients.select("id", F.explode(F.array_distinct(F.col("generalPractitioner")["id"])).alias("role"))
    directory = parts.directory.select(F.col("role_id").alias("role"), _length(row_text(parts.directory)).alias("child length"))
    team = roles.join(broadcast_if_small(directory, R.DIRECTORY_BROADCAST_ROWS), "role")

    def owned(records: DataFrame, patient: Column) -> DataFrame:
        return _listed(records, patient, _length(row_text(records)))

    sizes = _with_lists(owners, [
        _listed(team, F.col("id"), F.col("child length")),
        owned(parts.samples_with_parent, F.col("subject")["id"]),
        owned(parts.roots, F.col("subject")["id"]),
        _listed(_impression_lengths(parts), F.col("patient"), F.col("length")),
        owned(parts.requests_with_requester, F.col("subject")["id"]),
        owned(parts.study_enrollment, F.col("patient")),
    ])
    return sizes.select("id", F.col("length").alias("size_bytes"))

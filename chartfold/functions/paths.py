"""Column expressions that walk nested records: first elements, plucked fields,
literal references and reference lists.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none raises on an empty list (``get`` instead of ``[0]``,
which ANSI mode turns into an error).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST = 0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_first_path(root: Column | str, *steps: str | int) -> Column:
    """Follow struct fields (names) and list positions (ints) from ``root``.

    ``extract_first_path("investigation", 0, "item", 0, "uri")`` is
    ``investigation[0].item[0].uri``; the result is null as soon as a step
    meets a null, an empty list or a list that is too short. Later elements are
    never consulted.
    """
    c = _col(root)
    for step in steps:
        c = F.get(c, step) if isinstance(step, int) else c.getField(step)
    return c


def pluck_array_field(arr: Column | str, *fields: str) -> Column:
    """The value of a field path inside every element of a list, in order.

    Nulls are kept: a null element or a null field gives a null entry. A null
    list gives null and an empty list gives ``[]``.
    """

    def pick(x: Column) -> Column:
        for f in fields:
            x = x.getField(f)
        return x

    return F.transform(_col(arr), pick)


CLINICAL_IMPRESSION_PREFIX = "ClinicalImpression/"


def reference_id(ref: Column | str, prefix: str = CLINICAL_IMPRESSION_PREFIX) -> Column:
    """The target id of a literal reference ``<prefix><id>[/...]``.

    The prefix must match exactly (case counts); the id runs up to the next
    ``/`` or the end, so ``ClinicalImpression/12/_history/2`` gives ``12``.
    Anything else, including an empty id, gives null.
    """
    pattern = "^" + prefix.replace("/", "\\/") + "([^/]+)"
    return F.nullif(F.regexp_extract(_col(ref), pattern, 1), F.lit(""))


def reference_id_fixed_width(ref: Column | str, start: int = 20, width: int = 7) -> Column:
    """At most ``width`` characters of ``ref`` from 1-based position ``start``.

    The prefix is not checked and longer ids are cut; a shorter text gives what
    remains (possibly empty) and a null text gives null.
    """
    return F.substring(_col(ref), start, width)


def explode_references(
    df: DataFrame,
    key: str,
    arr: Column | str,
    value_name: str = "value",
    position_name: str | None = "position",
) -> DataFrame:
    """One row per list element: ``(key, position, value)``.

    A null or empty list gives no row and repeated elements give repeated
    rows. ``position`` is the element's 0-based index.
    """
    if position_name is None:
        return df.select(F.col(key), F.explode(_col(arr)).alias(value_name))
    return df.select(F.col(key), F.posexplode(_col(arr)).alias(position_name, value_name))

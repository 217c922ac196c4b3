"""Record-level transforms of FHIR lists: identifiers, extensions, links and codings.

They replace per-row user functions by higher-order functions that run in the
JVM (``transform``, ``filter``, ``exists``) and read fields by name, so the
order of fields inside a struct does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartfold.functions.paths import _col


def _keep_last_per_key(entries: Column) -> Column:
    """Drop every entry whose key occurs again later in the list."""
    return F.filter(
        entries,
        lambda x, i: ~F.exists(F.slice(entries, i + 2, F.size(entries) + 1), lambda y: y["k"] == x["k"]),
    )


def identifier_map(identifier: Column | str) -> Column:
    """``map<type.coding[0].code, value>`` over an identifier list, in order.

    Entries with no type, a null or empty coding or a null code are skipped.
    When a code repeats the last entry wins. An empty result or a null list
    gives null, never an empty map. Codes are case-sensitive.
    """
    entries = F.filter(
        F.transform(
            _col(identifier),
            lambda x: F.struct(
                F.get(x["type"]["coding"], 0)["code"].alias("k"),
                x["value"].alias("v"),
            ),
        ),
        lambda e: e["k"].isNotNull(),
    )
    kept = _keep_last_per_key(entries)
    return F.when(F.size(kept) > 0, F.map_from_entries(kept))


def extension_value(extensions: Column | str, url: str, field: str) -> Column:
    """``field`` of the first extension whose ``url`` equals ``url`` exactly, else null."""
    return F.get(F.filter(_col(extensions), lambda e: e["url"] == F.lit(url)), 0)[field]


# Family extension entries read from a patient: output column, url, typed value field.
FAMILY_EXTENSION_FIELDS = [
    ("familyId", "familyId", "valueId"),
    ("ethnicity", "ethnicity", "valueCode"),
    ("familyComposition", "familyComposition", "valueCode"),
    ("isProband", "isProband", "valueBoolean"),
    ("status", "status", "valueBoolean"),
]


def family_extension(extension: Column | str = "extension") -> Column:
    """The nested list holding a patient's family entries: ``extension[0].extension``."""
    return F.get(_col(extension), 0)["extension"]


def extension_values(extension: Column | str = "extension") -> list[Column]:
    """The five family extension columns of a patient, named as in the document."""
    inner = family_extension(extension)
    return [extension_value(inner, url, field).alias(name) for name, url, field in FAMILY_EXTENSION_FIELDS]


def family_links(
    link: Column | str = "link",
    relationship_path: tuple[str | int, ...] = ("extension", 0, "valueCode"),
    id_path: tuple[str | int, ...] = ("other", "id"),
) -> Column:
    """Each link entry as ``{relationship, id}``, in order.

    A null list gives null and an empty one ``[]``. The two paths are
    parameters because exports differ in where they keep the relationship code.
    """

    def follow(x: Column, path: tuple[str | int, ...]) -> Column:
        for step in path:
            x = F.get(x, step) if isinstance(step, int) else x.getField(step)
        return x

    return F.transform(
        _col(link),
        lambda x: F.struct(follow(x, relationship_path).alias("relationship"), follow(x, id_path).alias("id")),
    )


def phenotypes(coding: Column | str = "value.CodeableConcept.coding") -> Column:
    """``{code, display}`` of every coding, in order; null stays null and ``[]`` stays ``[]``."""
    return F.transform(_col(coding), lambda c: F.struct(c["code"].alias("code"), c["display"].alias("display")))


def first_interpretation_code(interpretation: Column | str = "interpretation") -> Column:
    """``interpretation[0].coding[0].code``: POS, NEG or IND for phenotype findings."""
    return F.get(F.get(_col(interpretation), 0)["coding"], 0)["code"]

"""Per-resource views of the nested-field functions.

Each view applies one function of ``chartfold.functions`` or one generic
operator of ``chartfold.operators`` to a whole resource table (one row per
id), so the function's behaviour can be inspected and checked on real
exports: first-element paths, plucked lists, literal references, reference
edges, identifier maps, family extensions and links, phenotypes, nested
column drops and single nest joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.functions import fhir, paths
from chartfold.operators.dedup import latest_per_id
from chartfold.operators.nesting import drop_nested_column, nest_many, nest_one
from chartfold.plans import resources as R
from chartfold.sources.tables import ResourceTables


def first_paths(tables: ResourceTables) -> DataFrame:
    """``id, first_item, first_code, age`` of each consultation, all read from first elements."""
    ci = latest_per_id(tables.clinical_impression, copies=True)
    return ci.select(
        "id",
        paths.extract_first_path("investigation", 0, "item", 0, "uri").alias("first_item"),
        paths.extract_first_path("investigation", 0, "code", "coding", 0, "code").alias("first_code"),
        paths.extract_first_path("extension", 0, "valueAge", "value").alias("age"),
    )


def group_member_ids(tables: ResourceTables) -> DataFrame:
    """``id, member_ids, size``: every member's entity id of each patient group, in order."""
    g = latest_per_id(tables.patient_group, copies=True)
    return g.select(
        "id",
        paths.pluck_array_field("member", "entity", "id").alias("member_ids"),
        F.coalesce(F.size("member"), F.lit(0)).cast("int").alias("size"),
    ).select("id", "member_ids", F.when(F.col("size") < 0, 0).otherwise(F.col("size")).alias("size"))


def request_references(tables: ResourceTables) -> DataFrame:
    """``id, reference, ci_ref, ci_ref_fixed_width`` of each service request."""
    sr = latest_per_id(tables.service_request, copies=True)
    ref = paths.extract_first_path("extension", 0, "valueReference", "reference")
    return sr.select(
        "id",
        ref.alias("reference"),
        paths.reference_id(ref).alias("ci_ref"),
        paths.reference_id_fixed_width(ref).alias("ci_ref_fixed_width"),
    )


def specimen_requests(tables: ResourceTables) -> DataFrame:
    """``id, position, request_id``: one edge per element of each specimen's request list."""
    sp = latest_per_id(tables.specimen, copies=True)
    edges = paths.explode_references(sp, "id", "request", value_name="r", position_name="position")
    return edges.select("id", F.col("position").cast("int"), F.col("r")["id"].alias("request_id"))


def identifier_maps(tables: ResourceTables) -> DataFrame:
    """``resource, id, identifier`` for every patient and practitioner."""
    pt = latest_per_id(tables.patient).select("id", "meta", "identifier").select(
        F.lit("patient").alias("resource"), "id", fhir.identifier_map("identifier").alias("identifier")
    )
    pr = latest_per_id(tables.practitioner.select("id", "meta", "identifier"), copies=True).select(
        F.lit("practitioner").alias("resource"), "id", fhir.identifier_map("identifier").alias("identifier")
    )
    return pt.unionByName(pr)


def patient_extension_values(tables: ResourceTables) -> DataFrame:
    """``id`` and the five family extension values of each patient."""
    return latest_per_id(tables.patient).select("id", "meta", "extension").select("id", *fhir.extension_values("extension"))


def patient_family_links(tables: ResourceTables) -> DataFrame:
    """``id, link``: each patient's links as ``{relationship, id}`` pairs."""
    return latest_per_id(tables.patient).select("id", "meta", "link").select("id", fhir.family_links("link").alias("link"))


def observation_phenotypes(tables: ResourceTables) -> DataFrame:
    """``id, phenotype``: each observation's coded value as ``{code, display}`` pairs."""
    obs = latest_per_id(tables.observation.select("id", "meta", "value"), copies=True)
    return obs.select("id", fhir.phenotypes(F.col("value")["CodeableConcept"]["coding"]).alias("phenotype"))


def observations_without(tables: ResourceTables, path: str = "code.coding.display") -> DataFrame:
    """The observation projection with the nested field ``path`` dropped."""
    return drop_nested_column(R.observations(tables.observation), path)


def organizations_with_roles(tables: ResourceTables) -> DataFrame:
    """``id, name, alias, roles``: each organization with its practitioner roles, ordered by id."""
    return nest_many(
        R.organizations(tables.organization),
        R.practitioner_roles(tables.practitioner_role),
        "id",
        "org_id",
        "roles",
        order_by=["id"],
    )


def patients_with_organization(tables: ResourceTables) -> DataFrame:
    """The patient projection with ``organization``, the managing organization's row or null."""
    return nest_one(
        R.patients(tables.patient),
        R.organizations(tables.organization),
        F.col("managingOrganization")["id"],
        "id",
        "organization",
    )

-- Reference result of impressions_with_assessor, computed from the flat tables.
with organization_d as (select * from organization qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
practitioner_d as (select * from practitioner qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
practitioner_role_d as (select * from practitioner_role qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
clinical_impression_d as (select * from clinical_impression qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
cip as (select id, subject, status, effective as ci_consultation_date, extension[1].valueAge.value as runtimePatientAge,
   assessor.id as assessor_role_id, investigation[1].item as iiu from clinical_impression_d),
dirf as (
  select r.id as role_id, r.organization.id as role_org_id, p.id as id, p.name as name, case when len(list_filter(p.identifier, lambda x: x.type.coding[1].code is not null)) > 0 then map_from_entries(list_transform(
    list_filter(list_filter(list_transform(p.identifier, lambda x: {'key': x.type.coding[1].code, 'value': x.value}), lambda e: e.key is not null),
      lambda e, i: not list_contains(list_transform(list_filter(list_transform(p.identifier, lambda x: {'key': x.type.coding[1].code, 'value': x.value}), lambda e2: e2.key is not null)[i + 1:], lambda y: y.key), e.key)),
    lambda e: e)) end as identifier,
    o.name as org_name, o.alias[1] as org_alias, o.id as org_id
  from practitioner_role_d r join practitioner_d p on r.practitioner.id = p.id join organization_d o on r.organization.id = o.id
)
select cip.*, dirf.role_id, dirf.name as assessor_name, dirf.org_name as assessor_org_name, dirf.org_id as assessor_org_id, dirf.id as assessor_id
from cip join dirf on cip.assessor_role_id = dirf.role_id

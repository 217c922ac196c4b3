-- Reference result of document_child_counts, computed from the flat tables.
with organization_d as (select * from organization qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
practitioner_d as (select * from practitioner qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
practitioner_role_d as (select * from practitioner_role qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
patient_d as (select * from patient qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last, ((active is not null)::int + (gender is not null)::int + (birthDate is not null)::int + (name is not null)::int + (generalPractitioner is not null)::int + (managingOrganization is not null)::int + (identifier is not null)::int + (link is not null)::int + (extension is not null)::int) desc) = 1),
observation_d as (select * from observation qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
clinical_impression_d as (select * from clinical_impression qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
family_history_d as (select * from family_history qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
service_request_d as (select * from service_request qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
specimen_d as (select * from specimen qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
patient_group_d as (select * from patient_group qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
research_study_d as (select * from research_study qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
dir as (
  select r.id as role_id, r.organization.id as role_org_id, p.id as id, p.name as name, o.name as org_name, o.alias[1] as org_alias, o.id as org_id
  from practitioner_role_d r join practitioner_d p on r.practitioner.id = p.id join organization_d o on r.organization.id = o.id
),
obs as (select id as obs_id, subject.id as subject_id, performer[1].id as performer_id from observation_d),
j2 as (select obs.*, dir.org_name as performer_org_name from obs join dir on obs.performer_id = dir.id),
ci as (select id, subject.id as subject_id, status, assessor.id as assessor_role_id, investigation[1].item as iiu from clinical_impression_d),
j3 as (select ci.*, dir.id as assessor_id from ci join dir on ci.assessor_role_id = dir.role_id),
sr as (select id, subject.id as subject_id, nullif(regexp_extract(extension[1].valueReference.reference, '^ClinicalImpression/([^/]+)', 1), '') as ci_ref, requester.id as requester_role_id from service_request_d),
j4 as (select sr.*, j3.status as ci_status from sr join j3 on sr.ci_ref = j3.id),
j5 as (select j4.* from j4 join dir on j4.requester_role_id = dir.role_id),
sp as (select id, subject.id as subject_id, parent[1].id as parent from specimen_d),
j7 as (
  select s.id as study_id, s.title, m.entity.id as patient
  from (select id, title, unnest(enrollment) as e from research_study_d) s
  join (select id, unnest(member) as m from patient_group_d) g on s.e.id = g.id
),
items as (select j3.id as ci_id, j3.subject_id, u as item from j3, (select unnest(list_distinct(list_transform(j3.iiu, lambda x: x.uri))) as u) where u is not null),
edges as (
  select p.id, 'practitioner' as relation, d.role_id as child_id
    from (select id, unnest(list_distinct(list_transform(generalPractitioner, lambda g: g.id))) as r from patient_d) p join dir d on p.r = d.role_id
  union all select p.id, 'organization', o.id from patient_d p join organization_d o on p.managingOrganization.id = o.id
  union all select subject_id, 'sample', id from sp where parent is not null and subject_id in (select id from patient_d)
  union all select subject_id, 'specimen', id from sp where parent is null and subject_id in (select id from patient_d)
  union all select subject_id, 'impression', id from j3 where subject_id in (select id from patient_d)
  union all select i.subject_id, 'observation', j2.obs_id from items i join j2 on i.item = j2.obs_id where i.subject_id in (select id from patient_d)
  union all select i.subject_id, 'family_history', f.id from items i join family_history_d f on i.item = f.id where i.subject_id in (select id from patient_d)
  union all select subject_id, 'request', id from j5 where subject_id in (select id from patient_d)
  union all select patient, 'study', study_id from j7 where patient in (select id from patient_d)
),
counts as (
  select p.id,
    cast(count(*) filter (where relation = 'practitioner') as integer) as n_practitioners,
    count(*) filter (where relation = 'organization') > 0 as has_organization,
    cast(count(*) filter (where relation = 'sample') as integer) as n_samples,
    cast(count(*) filter (where relation = 'specimen') as integer) as n_specimens,
    cast(count(*) filter (where relation = 'impression') as integer) as n_impressions,
    cast(count(*) filter (where relation = 'observation') as integer) as n_observations,
    cast(count(*) filter (where relation = 'family_history') as integer) as n_family_histories,
    cast(count(*) filter (where relation = 'request') as integer) as n_requests,
    cast(count(*) filter (where relation = 'study') as integer) as n_studies
  from patient_d p left join edges e on p.id = e.id group by p.id
)
select * from counts

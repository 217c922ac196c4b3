-- Reference result of dropped_by_joins, computed from the flat tables.
with organization_d as (select * from organization qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
practitioner_d as (select * from practitioner qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
practitioner_role_d as (select * from practitioner_role qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
observation_d as (select * from observation qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
clinical_impression_d as (select * from clinical_impression qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
service_request_d as (select * from service_request qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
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
j5 as (select j4.* from j4 join dir on j4.requester_role_id = dir.role_id)
select 'practitioner_directory' as stage, (select count(*) from practitioner_role_d) as rows_in,
  (select count(*) from practitioner_role_d where id in (select role_id from dir)) as rows_matched, (select count(*) from dir) as rows_out
union all select 'observations_with_performer', (select count(*) from obs), (select count(*) from obs where performer_id in (select id from dir)), (select count(*) from j2)
union all select 'impressions_with_assessor', (select count(*) from ci), (select count(*) from ci where assessor_role_id in (select role_id from dir)), (select count(*) from j3)
union all select 'requests_with_impression', (select count(*) from sr), (select count(*) from sr where ci_ref in (select id from j3)), (select count(*) from j4)
union all select 'requests_with_requester', (select count(*) from j4), (select count(*) from j4 where requester_role_id in (select role_id from dir)), (select count(*) from j5)

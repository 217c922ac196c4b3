-- Reference result of duplicate_resources, computed from the flat tables.
with r as (
select 'organization' as resource, id, count(*) as rows, count(distinct organization) as distinct_rows, max(try_cast(meta.versionId as bigint)) as max_version from organization group by id having count(*) > 1
  union all select 'practitioner' as resource, id, count(*) as rows, count(distinct practitioner) as distinct_rows, max(try_cast(meta.versionId as bigint)) as max_version from practitioner group by id having count(*) > 1
  union all select 'practitioner_role' as resource, id, count(*) as rows, count(distinct practitioner_role) as distinct_rows, max(try_cast(meta.versionId as bigint)) as max_version from practitioner_role group by id having count(*) > 1
  union all select 'patient' as resource, id, count(*) as rows, count(distinct patient) as distinct_rows, max(try_cast(meta.versionId as bigint)) as max_version from patient group by id having count(*) > 1
  union all select 'observation' as resource, id, count(*) as rows, count(distinct observation) as distinct_rows, max(try_cast(meta.versionId as bigint)) as max_version from observation group by id having count(*) > 1
  union all select 'clinical_impression' as resource, id, count(*) as rows, count(distinct clinical_impression) as distinct_rows, max(try_cast(meta.versionId as bigint)) as max_version from clinical_impression group by id having count(*) > 1
  union all select 'family_history' as resource, id, count(*) as rows, count(distinct family_history) as distinct_rows, max(try_cast(meta.versionId as bigint)) as max_version from family_history group by id having count(*) > 1
  union all select 'service_request' as resource, id, count(*) as rows, count(distinct service_request) as distinct_rows, max(try_cast(meta.versionId as bigint)) as max_version from service_request group by id having count(*) > 1
  union all select 'specimen' as resource, id, count(*) as rows, count(distinct specimen) as distinct_rows, max(try_cast(meta.versionId as bigint)) as max_version from specimen group by id having count(*) > 1
  union all select 'patient_group' as resource, id, count(*) as rows, count(distinct patient_group) as distinct_rows, max(try_cast(meta.versionId as bigint)) as max_version from patient_group group by id having count(*) > 1
  union all select 'research_study' as resource, id, count(*) as rows, count(distinct research_study) as distinct_rows, max(try_cast(meta.versionId as bigint)) as max_version from research_study group by id having count(*) > 1
)
select * from r

-- One row per role: practitioner reference and organization id.
with r as (
  select * from practitioner_role
  qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1
)
select id, practitioner, organization.id as org_id from r

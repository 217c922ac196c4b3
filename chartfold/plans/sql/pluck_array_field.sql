-- Member entity ids of each patient group, in order, nulls kept.
with g as (
  select * from patient_group
  qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1
)
select id, list_transform(member, lambda m: m.entity.id) as member_ids, cast(coalesce(len(member), 0) as integer) as size from g

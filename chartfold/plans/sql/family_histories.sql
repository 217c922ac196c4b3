-- One row per family history, keyed fmh_id.
with f as (
  select * from family_history
  qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1
)
select id as fmh_id, status, patient, relationship, date, note from f

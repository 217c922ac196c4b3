-- Consultation id of each request's literal reference, whole-id and fixed-width.
with s as (
  select * from service_request
  qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1
), r as (select id, extension[1].valueReference.reference as reference from s)
select id, reference,
  nullif(regexp_extract(reference, '^ClinicalImpression/([^/]+)', 1), '') as ci_ref,
  case when reference is null then null else substr(reference, 20, 7) end as ci_ref_fixed_width
from r

-- First-element paths of each consultation.
with c as (
  select * from clinical_impression
  qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1
)
select id,
  investigation[1].item[1].uri as first_item,
  investigation[1].code.coding[1].code as first_code,
  extension[1].valueAge.value as age
from c

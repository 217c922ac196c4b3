-- Family extension values of each patient: first entry of extension[0].extension per url.
with p as (
  select * from patient
  qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last, ((active is not null)::int + (gender is not null)::int + (birthDate is not null)::int + (name is not null)::int + (generalPractitioner is not null)::int + (managingOrganization is not null)::int + (identifier is not null)::int + (link is not null)::int + (extension is not null)::int) desc) = 1
), e as (select id, extension[1].extension as x from p)
select id,
  list_filter(x, lambda v: v.url = 'familyId')[1].valueId as familyId,
  list_filter(x, lambda v: v.url = 'ethnicity')[1].valueCode as ethnicity,
  list_filter(x, lambda v: v.url = 'familyComposition')[1].valueCode as familyComposition,
  list_filter(x, lambda v: v.url = 'isProband')[1].valueBoolean as isProband,
  list_filter(x, lambda v: v.url = 'status')[1].valueBoolean as status
from e

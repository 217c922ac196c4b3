-- Reference result of family_pedigrees, computed from the flat tables.
with patient_d as (select * from patient qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last, ((active is not null)::int + (gender is not null)::int + (birthDate is not null)::int + (name is not null)::int + (generalPractitioner is not null)::int + (managingOrganization is not null)::int + (identifier is not null)::int + (link is not null)::int + (extension is not null)::int) desc) = 1),
e as (select id, extension[1].extension as x from patient_d),
v as (select id, list_filter(x, lambda z: z.url = 'familyId')[1].valueId as family_id,
   list_filter(x, lambda z: z.url = 'familyComposition')[1].valueCode as comp,
   list_filter(x, lambda z: z.url = 'isProband')[1].valueBoolean as proband from e),
f as (select family_id, count(*) as members, count(*) filter (where proband) as probands,
   list_sort(list_distinct(list(comp) filter (where comp is not null))) as compositions from v where family_id is not null group by family_id)
select family_id, members, probands, coalesce(compositions, []) as compositions,
  coalesce(len(compositions) = 1 and ((compositions[1] = 'solo' and members = 1) or (compositions[1] = 'duo' and members = 2) or (compositions[1] = 'trio' and members = 3)), false) as consistent
from f

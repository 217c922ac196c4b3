-- Reference result of nest_one, computed from the flat tables.
with organization_d as (select * from organization qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
patient_d as (select * from patient qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last, ((active is not null)::int + (gender is not null)::int + (birthDate is not null)::int + (name is not null)::int + (generalPractitioner is not null)::int + (managingOrganization is not null)::int + (identifier is not null)::int + (link is not null)::int + (extension is not null)::int) desc) = 1),
pats as (select id, active, gender, birthDate, name, generalPractitioner, managingOrganization, case when len(list_filter(identifier, lambda x: x.type.coding[1].code is not null)) > 0 then map_from_entries(list_transform(
    list_filter(list_filter(list_transform(identifier, lambda x: {'key': x.type.coding[1].code, 'value': x.value}), lambda e: e.key is not null),
      lambda e, i: not list_contains(list_transform(list_filter(list_transform(identifier, lambda x: {'key': x.type.coding[1].code, 'value': x.value}), lambda e2: e2.key is not null)[i + 1:], lambda y: y.key), e.key)),
    lambda e: e)) end as identifier,
  list_transform(link, lambda l: {'relationship': l.extension[1].valueCode, 'id': l.other.id}) as link,
  list_filter(extension[1].extension, lambda z: z.url = 'familyId')[1].valueId as familyId,
  list_filter(extension[1].extension, lambda z: z.url = 'ethnicity')[1].valueCode as ethnicity,
  list_filter(extension[1].extension, lambda z: z.url = 'familyComposition')[1].valueCode as familyComposition,
  list_filter(extension[1].extension, lambda z: z.url = 'isProband')[1].valueBoolean as isProband,
  list_filter(extension[1].extension, lambda z: z.url = 'status')[1].valueBoolean as status from patient_d)
select pats.*, case when o.id is null then null else {'id': o.id, 'name': o.name, 'alias': o.alias[1]} end as organization
from pats left join organization_d o on pats.managingOrganization.id = o.id

-- Reference result of identifier_map, computed from the flat tables.
with practitioner_d as (select * from practitioner qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
patient_d as (select * from patient qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last, ((active is not null)::int + (gender is not null)::int + (birthDate is not null)::int + (name is not null)::int + (generalPractitioner is not null)::int + (managingOrganization is not null)::int + (identifier is not null)::int + (link is not null)::int + (extension is not null)::int) desc) = 1)
select 'patient' as resource, id, case when len(list_filter(identifier, lambda x: x.type.coding[1].code is not null)) > 0 then map_from_entries(list_transform(
    list_filter(list_filter(list_transform(identifier, lambda x: {'key': x.type.coding[1].code, 'value': x.value}), lambda e: e.key is not null),
      lambda e, i: not list_contains(list_transform(list_filter(list_transform(identifier, lambda x: {'key': x.type.coding[1].code, 'value': x.value}), lambda e2: e2.key is not null)[i + 1:], lambda y: y.key), e.key)),
    lambda e: e)) end as identifier from patient_d
union all select 'practitioner', id, case when len(list_filter(identifier, lambda x: x.type.coding[1].code is not null)) > 0 then map_from_entries(list_transform(
    list_filter(list_filter(list_transform(identifier, lambda x: {'key': x.type.coding[1].code, 'value': x.value}), lambda e: e.key is not null),
      lambda e, i: not list_contains(list_transform(list_filter(list_transform(identifier, lambda x: {'key': x.type.coding[1].code, 'value': x.value}), lambda e2: e2.key is not null)[i + 1:], lambda y: y.key), e.key)),
    lambda e: e)) end from practitioner_d

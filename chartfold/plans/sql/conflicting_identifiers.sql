-- Reference result of conflicting_identifiers, computed from the flat tables.
with patient_d as (select * from patient qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last, ((active is not null)::int + (gender is not null)::int + (birthDate is not null)::int + (name is not null)::int + (generalPractitioner is not null)::int + (managingOrganization is not null)::int + (identifier is not null)::int + (link is not null)::int + (extension is not null)::int) desc) = 1),
e as (select distinct p.id, i.system, trim(i.value, ' 	

') as value from patient_d p, (select unnest(p.identifier) as i)
      where i.system is not null and i.value is not null and trim(i.value, ' 	

') <> '')
select system, value, list_sort(list(id)) as patients, cast(count(*) as integer) as n from e group by system, value having count(*) >= 2

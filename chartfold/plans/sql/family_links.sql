-- Reference result of family_links, computed from the flat tables.
with patient_d as (select * from patient qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last, ((active is not null)::int + (gender is not null)::int + (birthDate is not null)::int + (name is not null)::int + (generalPractitioner is not null)::int + (managingOrganization is not null)::int + (identifier is not null)::int + (link is not null)::int + (extension is not null)::int) desc) = 1)
select id, list_transform(link, lambda l: {'relationship': l.extension[1].valueCode, 'id': l.other.id}) as link from patient_d

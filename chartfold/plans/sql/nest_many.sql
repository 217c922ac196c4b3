-- Reference result of nest_many, computed from the flat tables.
with organization_d as (select * from organization qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
practitioner_role_d as (select * from practitioner_role qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1)
select o.id, o.name, o.alias[1] as alias,
  coalesce((select list({'id': r.id, 'practitioner': r.practitioner, 'org_id': r.organization.id} order by r.id) from practitioner_role_d r where r.organization.id = o.id), []) as roles
from organization_d o

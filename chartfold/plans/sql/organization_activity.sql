-- Reference result of organization_activity, computed from the flat tables.
with organization_d as (select * from organization qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
practitioner_role_d as (select * from practitioner_role qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
patient_d as (select * from patient qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last, ((active is not null)::int + (gender is not null)::int + (birthDate is not null)::int + (name is not null)::int + (generalPractitioner is not null)::int + (managingOrganization is not null)::int + (identifier is not null)::int + (link is not null)::int + (extension is not null)::int) desc) = 1),
clinical_impression_d as (select * from clinical_impression qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
service_request_d as (select * from service_request qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1)
select o.id,
  (select count(*) from patient_d p where p.managingOrganization.id = o.id) as patients,
  (select count(*) from practitioner_role_d r where r.organization.id = o.id) as roles,
  (select count(*) from clinical_impression_d c join practitioner_role_d r on c.assessor.id = r.id where r.organization.id = o.id) as impressions,
  (select count(*) from service_request_d s join practitioner_role_d r on s.requester.id = r.id where r.organization.id = o.id) as requests
from organization_d o

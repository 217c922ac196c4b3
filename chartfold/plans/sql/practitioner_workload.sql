-- Reference result of practitioner_workload, computed from the flat tables.
with practitioner_d as (select * from practitioner qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
practitioner_role_d as (select * from practitioner_role qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
observation_d as (select * from observation qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
clinical_impression_d as (select * from clinical_impression qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
service_request_d as (select * from service_request qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1)
select p.id,
  (select count(*) from observation_d o where o.performer[1].id = p.id) as observations,
  (select count(*) from clinical_impression_d c join practitioner_role_d r on c.assessor.id = r.id where r.practitioner.id = p.id) as impressions,
  (select count(*) from service_request_d s join practitioner_role_d r on s.requester.id = r.id where r.practitioner.id = p.id) as requests
from practitioner_d p

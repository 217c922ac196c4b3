-- Patient-owned records whose patient reference is null or unknown.
with ids as (select distinct id from patient where id is not null),
refs as (
  select 'observation' as resource, id, subject.id as patient_ref from (select * from observation qualify row_number() over (partition by id order by 1) = 1)
  union all select 'clinical_impression', id, subject.id from (select * from clinical_impression qualify row_number() over (partition by id order by 1) = 1)
  union all select 'family_history', id, patient.id from (select * from family_history qualify row_number() over (partition by id order by 1) = 1)
  union all select 'service_request', id, subject.id from (select * from service_request qualify row_number() over (partition by id order by 1) = 1)
  union all select 'specimen', id, subject.id from (select * from specimen qualify row_number() over (partition by id order by 1) = 1)
)
select resource, id, patient_ref from refs where patient_ref is null or patient_ref not in (select id from ids)

-- Reference result of patient_timeline, computed from the flat tables.
with observation_d as (select * from observation qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
clinical_impression_d as (select * from clinical_impression qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
family_history_d as (select * from family_history qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
service_request_d as (select * from service_request qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
specimen_d as (select * from specimen qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
ev as (
  select subject.id as patient_id, 'observation' as kind, id, case
    when regexp_matches(effective.dateTime, '^\d{4}-\d{2}-\d{2}') then try_strptime(substr(effective.dateTime, 1, 10), '%Y-%m-%d')::date
    when regexp_matches(effective.dateTime, '^\d{4}-\d{2}$') then try_strptime(effective.dateTime || '-01', '%Y-%m-%d')::date
    when regexp_matches(effective.dateTime, '^\d{4}$') then try_strptime(effective.dateTime || '-01-01', '%Y-%m-%d')::date end as date from observation_d
  union all select subject.id, 'clinical_impression', id, case
    when regexp_matches(effective.dateTime, '^\d{4}-\d{2}-\d{2}') then try_strptime(substr(effective.dateTime, 1, 10), '%Y-%m-%d')::date
    when regexp_matches(effective.dateTime, '^\d{4}-\d{2}$') then try_strptime(effective.dateTime || '-01', '%Y-%m-%d')::date
    when regexp_matches(effective.dateTime, '^\d{4}$') then try_strptime(effective.dateTime || '-01-01', '%Y-%m-%d')::date end from clinical_impression_d
  union all select subject.id, 'service_request', id, case
    when regexp_matches(authoredOn, '^\d{4}-\d{2}-\d{2}') then try_strptime(substr(authoredOn, 1, 10), '%Y-%m-%d')::date
    when regexp_matches(authoredOn, '^\d{4}-\d{2}$') then try_strptime(authoredOn || '-01', '%Y-%m-%d')::date
    when regexp_matches(authoredOn, '^\d{4}$') then try_strptime(authoredOn || '-01-01', '%Y-%m-%d')::date end from service_request_d
  union all select subject.id, 'specimen', id, case
    when regexp_matches(receivedTime, '^\d{4}-\d{2}-\d{2}') then try_strptime(substr(receivedTime, 1, 10), '%Y-%m-%d')::date
    when regexp_matches(receivedTime, '^\d{4}-\d{2}$') then try_strptime(receivedTime || '-01', '%Y-%m-%d')::date
    when regexp_matches(receivedTime, '^\d{4}$') then try_strptime(receivedTime || '-01-01', '%Y-%m-%d')::date end from specimen_d
  union all select patient.id, 'family_history', id, case
    when regexp_matches(date, '^\d{4}-\d{2}-\d{2}') then try_strptime(substr(date, 1, 10), '%Y-%m-%d')::date
    when regexp_matches(date, '^\d{4}-\d{2}$') then try_strptime(date || '-01', '%Y-%m-%d')::date
    when regexp_matches(date, '^\d{4}$') then try_strptime(date || '-01-01', '%Y-%m-%d')::date end from family_history_d
)
select patient_id, kind, id, date, cast(row_number() over (partition by patient_id order by date, kind, id) as integer) as seq
from ev where date is not null and patient_id in (select id from patient)

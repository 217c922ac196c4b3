-- Reference result of consultation_sequence, computed from the flat tables.
with clinical_impression_d as (select * from clinical_impression qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
c as (select id, subject.id as patient_id, case
    when regexp_matches(effective.dateTime, '^\d{4}-\d{2}-\d{2}') then try_strptime(substr(effective.dateTime, 1, 10), '%Y-%m-%d')::date
    when regexp_matches(effective.dateTime, '^\d{4}-\d{2}$') then try_strptime(effective.dateTime || '-01', '%Y-%m-%d')::date
    when regexp_matches(effective.dateTime, '^\d{4}$') then try_strptime(effective.dateTime || '-01-01', '%Y-%m-%d')::date end as date from clinical_impression_d where subject.id in (select id from patient)),
s as (select *, row_number() over (partition by patient_id order by date asc nulls last, id) as seq,
   lag(id) over (partition by patient_id order by date asc nulls last, id) as previous_id,
   lag(date) over (partition by patient_id order by date asc nulls last, id) as previous_date from c)
select id, patient_id, date, cast(seq as integer) as seq, previous_id, cast(date - previous_date as integer) as days_since_previous from s

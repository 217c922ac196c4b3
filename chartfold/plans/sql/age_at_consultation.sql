-- Reference result of age_at_consultation, computed from the flat tables.
with patient_d as (select * from patient qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last, ((active is not null)::int + (gender is not null)::int + (birthDate is not null)::int + (name is not null)::int + (generalPractitioner is not null)::int + (managingOrganization is not null)::int + (identifier is not null)::int + (link is not null)::int + (extension is not null)::int) desc) = 1),
clinical_impression_d as (select * from clinical_impression qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
c as (select id, subject.id as pid, case
    when regexp_matches(effective.dateTime, '^\d{4}-\d{2}-\d{2}') then try_strptime(substr(effective.dateTime, 1, 10), '%Y-%m-%d')::date
    when regexp_matches(effective.dateTime, '^\d{4}-\d{2}$') then try_strptime(effective.dateTime || '-01', '%Y-%m-%d')::date
    when regexp_matches(effective.dateTime, '^\d{4}$') then try_strptime(effective.dateTime || '-01-01', '%Y-%m-%d')::date end as d, extension[1].valueAge.value as recorded_age from clinical_impression_d),
p as (select id, try_strptime(birthDate, '%Y-%m-%d')::date as b from patient_d where regexp_matches(birthDate, '^\d{4}-\d{2}-\d{2}$')),
j as (select c.id, cast(date_part('year', d) - date_part('year', b) - case when (date_part('month', d), date_part('day', d)) < (date_part('month', b), date_part('day', b)) then 1 else 0 end as integer) as computed_age, recorded_age
      from c join p on c.pid = p.id where c.d is not null and p.b is not null)
select id, computed_age, recorded_age, coalesce(abs(recorded_age - computed_age) > 1, false) as mismatch from j

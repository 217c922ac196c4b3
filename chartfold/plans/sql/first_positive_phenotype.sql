-- Reference result of first_positive_phenotype, computed from the flat tables.
with observation_d as (select * from observation qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
pc as (
  select o.id, o.subject.id as patient_id, o.effective.dateTime as t, unnest(list_distinct(list_transform(o.value.CodeableConcept.coding, lambda c: c.code))) as code
  from observation_d o
  where coalesce(o.status not in ('entered-in-error', 'cancelled'), true) and o.interpretation[1].coding[1].code = 'POS'
    and o.subject.id in (select id from patient)
),
dated as (select *, case
    when regexp_matches(t, '^\d{4}-\d{2}-\d{2}') then try_strptime(substr(t, 1, 10), '%Y-%m-%d')::date
    when regexp_matches(t, '^\d{4}-\d{2}$') then try_strptime(t || '-01', '%Y-%m-%d')::date
    when regexp_matches(t, '^\d{4}$') then try_strptime(t || '-01-01', '%Y-%m-%d')::date end as d from pc where code is not null)
select patient_id, code, min(d) as first_date, count(*) as observations from dated group by all

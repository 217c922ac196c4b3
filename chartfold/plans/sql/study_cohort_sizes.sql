-- Reference result of study_cohort_sizes, computed from the flat tables.
with patient_group_d as (select * from patient_group qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
research_study_d as (select * from research_study qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
j7 as (
  select s.id as study_id, s.title, m.entity.id as patient
  from (select id, title, unnest(enrollment) as e from research_study_d) s
  join (select id, unnest(member) as m from patient_group_d) g on s.e.id = g.id
)
select s.id, s.title,
  (select count(*) from j7 where j7.study_id = s.id) as enrolments,
  (select count(distinct patient) from j7 where j7.study_id = s.id and patient in (select id from patient)) as patients,
  (select count(distinct patient) from j7 where j7.study_id = s.id and patient is not null and patient not in (select id from patient where id is not null)) as unknown_members
from research_study_d s

-- Reference result of study_members, computed from the flat tables.
with patient_group_d as (select * from patient_group qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
research_study_d as (select * from research_study qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1)
select s.id, s.title, m as patient from (select id, title, unnest(enrollment) as e from research_study_d) s
  join (select id, unnest(member) as m from patient_group_d) g on s.e.id = g.id

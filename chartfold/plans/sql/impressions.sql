-- Reference result of impressions, computed from the flat tables.
with clinical_impression_d as (select * from clinical_impression qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
cip as (select id, subject, status, effective as ci_consultation_date, extension[1].valueAge.value as runtimePatientAge,
   assessor.id as assessor_role_id, investigation[1].item as iiu from clinical_impression_d)
select * from cip

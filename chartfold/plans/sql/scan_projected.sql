-- Reference result of scan_projected, computed from the flat tables.
select 'organization' as "table", count(*) as rows, count(distinct id) as distinct_ids, count(*) - (select count(*) from (select distinct * from organization)) as repeated_rows, count(*) filter (where id is null or id = '') as null_ids from organization
union all select 'practitioner' as "table", count(*) as rows, count(distinct id) as distinct_ids, count(*) - (select count(*) from (select distinct * from practitioner)) as repeated_rows, count(*) filter (where id is null or id = '') as null_ids from practitioner
union all select 'practitioner_role' as "table", count(*) as rows, count(distinct id) as distinct_ids, count(*) - (select count(*) from (select distinct * from practitioner_role)) as repeated_rows, count(*) filter (where id is null or id = '') as null_ids from practitioner_role
union all select 'patient' as "table", count(*) as rows, count(distinct id) as distinct_ids, count(*) - (select count(*) from (select distinct * from patient)) as repeated_rows, count(*) filter (where id is null or id = '') as null_ids from patient
union all select 'observation' as "table", count(*) as rows, count(distinct id) as distinct_ids, count(*) - (select count(*) from (select distinct * from observation)) as repeated_rows, count(*) filter (where id is null or id = '') as null_ids from observation
union all select 'clinical_impression' as "table", count(*) as rows, count(distinct id) as distinct_ids, count(*) - (select count(*) from (select distinct * from clinical_impression)) as repeated_rows, count(*) filter (where id is null or id = '') as null_ids from clinical_impression
union all select 'family_history' as "table", count(*) as rows, count(distinct id) as distinct_ids, count(*) - (select count(*) from (select distinct * from family_history)) as repeated_rows, count(*) filter (where id is null or id = '') as null_ids from family_history
union all select 'service_request' as "table", count(*) as rows, count(distinct id) as distinct_ids, count(*) - (select count(*) from (select distinct * from service_request)) as repeated_rows, count(*) filter (where id is null or id = '') as null_ids from service_request
union all select 'specimen' as "table", count(*) as rows, count(distinct id) as distinct_ids, count(*) - (select count(*) from (select distinct * from specimen)) as repeated_rows, count(*) filter (where id is null or id = '') as null_ids from specimen
union all select 'patient_group' as "table", count(*) as rows, count(distinct id) as distinct_ids, count(*) - (select count(*) from (select distinct * from patient_group)) as repeated_rows, count(*) filter (where id is null or id = '') as null_ids from patient_group
union all select 'research_study' as "table", count(*) as rows, count(distinct id) as distinct_ids, count(*) - (select count(*) from (select distinct * from research_study)) as repeated_rows, count(*) filter (where id is null or id = '') as null_ids from research_study

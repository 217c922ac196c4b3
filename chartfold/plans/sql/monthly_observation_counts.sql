-- Observations per month of effective date and status.
with o as (select * from observation qualify row_number() over (partition by id order by 1) = 1)
select case when regexp_matches(effective.dateTime, '^\d{4}-\d{2}') then substr(effective.dateTime, 1, 7) end as month,
  status, count(*) as observations
from o group by all

-- Observations updated more than 30 days after their effective instant.
with o as (select * from observation qualify row_number() over (partition by id order by 1) = 1),
i as (
  select id,
    case
      when regexp_matches(effective.dateTime, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$') then try_cast(effective.dateTime as timestamptz)
      when regexp_matches(effective.dateTime, '^\d{4}-\d{2}-\d{2}$') then try_cast(effective.dateTime || 'T00:00:00Z' as timestamptz)
    end as effective_at,
    meta.lastUpdated as last_updated
  from o
)
select id, effective_at, last_updated, (epoch_us(last_updated) - epoch_us(effective_at)) / 86400000000.0 as delay_days
from i where (epoch_us(last_updated) - epoch_us(effective_at)) / 86400000000.0 > 30

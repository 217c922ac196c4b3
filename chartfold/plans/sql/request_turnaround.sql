-- Reference result of request_turnaround, computed from the flat tables.
with service_request_d as (select * from service_request qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
specimen_d as (select * from specimen qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
s as (select id, case
      when regexp_matches(authoredOn, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$') then try_cast(authoredOn as timestamptz)
      when regexp_matches(authoredOn, '^\d{4}-\d{2}-\d{2}$') then try_cast(authoredOn || 'T00:00:00Z' as timestamptz) end as authored_on from service_request_d),
r as (select u as rid, min(t) as first_received from (
   select unnest(list_distinct(list_transform(request, lambda x: x.id))) as u, case
      when regexp_matches(receivedTime, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$') then try_cast(receivedTime as timestamptz)
      when regexp_matches(receivedTime, '^\d{4}-\d{2}-\d{2}$') then try_cast(receivedTime || 'T00:00:00Z' as timestamptz) end as t from specimen_d) where u is not null group by u)
select s.id, s.authored_on, r.first_received, (epoch_us(r.first_received) - epoch_us(s.authored_on)) / 3600000000.0 as turnaround_hours
from s left join r on s.id = r.rid

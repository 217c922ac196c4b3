-- One row per element of each specimen's request list.
with s as (
  select * from specimen
  qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1
)
select id, cast(generate_subscripts(request, 1) - 1 as integer) as position, unnest(request).id as request_id
from s where request is not null and len(request) > 0

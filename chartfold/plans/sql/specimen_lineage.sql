-- Reference result of specimen_lineage, computed from the flat tables.
with recursive specimen_d as (select * from specimen qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
nodes as (select id, parent[1].id as nxt from specimen_d),
walk as (
  select id as start, id as cur, 0 as steps, [id] as seen, false as looped from nodes
  union all
  select w.start, n.id, w.steps + 1, list_append(w.seen, n.id), list_contains(w.seen, n.id)
  from walk w join nodes c on c.id = w.cur join nodes n on n.id = c.nxt
  where not w.looped
),
last as (select start, arg_max(cur, steps) as cur, max(steps) as steps, bool_or(looped) as looped from walk group by start)
select l.start as id,
  case when l.looped then null when c.nxt is null then l.cur end as root_id,
  case when l.looped then null else cast(l.steps as integer) end as depth,
  case when l.looped then 'cycle' when c.nxt is null then 'ok' else 'unknown_parent' end as status
from last l join nodes c on c.id = l.cur

-- Every specimen once with its first parent id and kind.
with s as (
  select * from specimen
  qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1
)
select id, parent[1].id as parent, case when parent[1].id is null then 'root' else 'sample' end as kind from s

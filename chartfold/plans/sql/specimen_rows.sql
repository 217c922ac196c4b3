-- Reference result of specimen_rows, computed from the flat tables.
with specimen_d as (select * from specimen qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1)
select id, subject, status, list_transform(request, lambda r: r.id) as request,
  list_transform(container[1].identifier, lambda i: i.value) as container, type, parent[1].id as parent from specimen_d

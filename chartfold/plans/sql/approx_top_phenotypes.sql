-- Reference result of approx_top_phenotypes, computed from the flat tables.
with observation_d as (select * from observation qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
carriers as (
  select o.id as obs_id, o.subject.id as subject_id, coalesce(o.interpretation[1].coding[1].code = 'POS', false) as positive, c.code, c.display
  from observation_d o, (select unnest(o.value.CodeableConcept.coding) as c)
  where coalesce(o.status not in ('entered-in-error', 'cancelled'), true) and c.code is not null
)
select code, count(distinct obs_id) as estimate from carriers group by code order by estimate desc, code limit 20

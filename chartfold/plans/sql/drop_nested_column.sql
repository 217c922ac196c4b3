-- Reference result of drop_nested_column, computed from the flat tables.
with observation_d as (select * from observation qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
obsp as (select id, status, code, subject, effective,
   list_transform(value.CodeableConcept.coding, lambda c: {'code': c.code, 'display': c.display}) as phenotype,
   note, interpretation[1].coding[1].code as observed, id as obs_id, performer[1].id as performer_id from observation_d)
select id, status, {'coding': list_transform(code.coding, lambda c: {'code': c.code, 'system': c.system}), 'text': code.text} as code,
  subject, effective, phenotype, note, observed, obs_id, performer_id from obsp

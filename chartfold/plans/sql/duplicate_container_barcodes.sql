-- Reference result of duplicate_container_barcodes, computed from the flat tables.
with specimen_d as (select * from specimen qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
e as (select distinct id, upper(trim(v, ' 	

')) as barcode from (
   select s.id, unnest(list_transform(c.identifier, lambda i: i.value)) as v from specimen_d s, (select unnest(s.container) as c)) where v is not null)
select barcode, list_sort(list(id)) as specimens, cast(count(*) as integer) as n from e where barcode <> '' group by barcode having count(*) >= 2

-- Reference result of family_link_components, computed from the flat tables.
with recursive patient_d as (select * from patient qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last, ((active is not null)::int + (gender is not null)::int + (birthDate is not null)::int + (name is not null)::int + (generalPractitioner is not null)::int + (managingOrganization is not null)::int + (identifier is not null)::int + (link is not null)::int + (extension is not null)::int) desc) = 1),
e as (select p.id as a, u as b from patient_d p, (select unnest(list_transform(p.link, lambda l: l.other.id)) as u)
      where u is not null and u in (select id from patient_d) and u <> p.id),
und as (select a, b from e union select b, a from e),
reach as (select id as node, id as other from patient_d union select r.node, und.b from reach r join und on r.other = und.a),
comp as (select node as id, min(other) as component from reach group by node)
select id, component, count(*) over (partition by component) as size from comp

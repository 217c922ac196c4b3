-- Reference result of dangling_references, computed from the flat tables.
select 'practitioner_role' as resource, 'practitioner.id' as path, count(v) as refs, count(v) filter (where v not in (select id from practitioner where id is not null)) as dangling from (select unnest([practitioner.id]) as v from practitioner_role)
union all select 'practitioner_role' as resource, 'organization.id' as path, count(v) as refs, count(v) filter (where v not in (select id from organization where id is not null)) as dangling from (select unnest([organization.id]) as v from practitioner_role)
union all select 'patient' as resource, 'generalPractitioner.id' as path, count(v) as refs, count(v) filter (where v not in (select id from practitioner_role where id is not null)) as dangling from (select unnest(list_transform(generalPractitioner, lambda x: x.id)) as v from patient)
union all select 'patient' as resource, 'managingOrganization.id' as path, count(v) as refs, count(v) filter (where v not in (select id from organization where id is not null)) as dangling from (select unnest([managingOrganization.id]) as v from patient)
union all select 'patient' as resource, 'link.other.id' as path, count(v) as refs, count(v) filter (where v not in (select id from patient where id is not null)) as dangling from (select unnest(list_transform(link, lambda x: x.other.id)) as v from patient)
union all select 'observation' as resource, 'subject.id' as path, count(v) as refs, count(v) filter (where v not in (select id from patient where id is not null)) as dangling from (select unnest([subject.id]) as v from observation)
union all select 'observation' as resource, 'performer.id' as path, count(v) as refs, count(v) filter (where v not in (select id from practitioner where id is not null)) as dangling from (select unnest(list_transform(performer, lambda x: x.id)) as v from observation)
union all select 'clinical_impression' as resource, 'subject.id' as path, count(v) as refs, count(v) filter (where v not in (select id from patient where id is not null)) as dangling from (select unnest([subject.id]) as v from clinical_impression)
union all select 'clinical_impression' as resource, 'assessor.id' as path, count(v) as refs, count(v) filter (where v not in (select id from practitioner_role where id is not null)) as dangling from (select unnest([assessor.id]) as v from clinical_impression)
union all select 'clinical_impression' as resource, 'investigation.item.uri' as path, count(v) as refs, count(v) filter (where v not in (select id from observation union select id from family_history)) as dangling from (select unnest(flatten(list_transform(investigation, lambda i: coalesce(list_transform(i.item, lambda x: x.uri), [])))) as v from clinical_impression)
union all select 'family_history' as resource, 'patient.id' as path, count(v) as refs, count(v) filter (where v not in (select id from patient where id is not null)) as dangling from (select unnest([patient.id]) as v from family_history)
union all select 'service_request' as resource, 'subject.id' as path, count(v) as refs, count(v) filter (where v not in (select id from patient where id is not null)) as dangling from (select unnest([subject.id]) as v from service_request)
union all select 'service_request' as resource, 'requester.id' as path, count(v) as refs, count(v) filter (where v not in (select id from practitioner_role where id is not null)) as dangling from (select unnest([requester.id]) as v from service_request)
union all select 'service_request' as resource, 'specimen.id' as path, count(v) as refs, count(v) filter (where v not in (select id from specimen where id is not null)) as dangling from (select unnest(list_transform(specimen, lambda x: x.id)) as v from service_request)
union all select 'service_request' as resource, 'ci_ref' as path, count(v) as refs, count(v) filter (where v not in (select id from clinical_impression where id is not null)) as dangling from (select unnest([nullif(regexp_extract(extension[1].valueReference.reference, '^ClinicalImpression/([^/]+)', 1), '')]) as v from service_request)
union all select 'specimen' as resource, 'subject.id' as path, count(v) as refs, count(v) filter (where v not in (select id from patient where id is not null)) as dangling from (select unnest([subject.id]) as v from specimen)
union all select 'specimen' as resource, 'request.id' as path, count(v) as refs, count(v) filter (where v not in (select id from service_request where id is not null)) as dangling from (select unnest(list_transform(request, lambda x: x.id)) as v from specimen)
union all select 'specimen' as resource, 'parent.id' as path, count(v) as refs, count(v) filter (where v not in (select id from specimen where id is not null)) as dangling from (select unnest(list_transform(parent, lambda x: x.id)) as v from specimen)
union all select 'patient_group' as resource, 'member.entity.id' as path, count(v) as refs, count(v) filter (where v not in (select id from patient where id is not null)) as dangling from (select unnest(list_transform(member, lambda x: x.entity.id)) as v from patient_group)
union all select 'research_study' as resource, 'enrollment.id' as path, count(v) as refs, count(v) filter (where v not in (select id from patient_group where id is not null)) as dangling from (select unnest(list_transform(enrollment, lambda x: x.id)) as v from research_study)

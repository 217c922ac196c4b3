-- Reference result of service_requests, computed from the flat tables.
with service_request_d as (select * from service_request qualify row_number() over (partition by id order by try_cast(meta.versionId as bigint) desc nulls last, meta.lastUpdated desc nulls last) = 1),
srp as (select id, status, intent, authoredOn, code, subject, specimen,
   nullif(regexp_extract(extension[1].valueReference.reference, '^ClinicalImpression/([^/]+)', 1), '') as ci_ref,
   requester.id as requester_role_id from service_request_d)
select * from srp

"""A small hand-written set of resources covering the edge cases of the document job.

All records are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from chartfold import schemas
from chartfold.sources.tables import FrameTables

META = '"meta":{"versionId":"1","lastUpdated":"2020-01-01T00:00:00Z"}'

RECORDS = {
    "organization": [
        '{"id":"OR1","name":"North Hospital","alias":["NH","North"]}',
        '{"id":"OR2","name":"South Lab","alias":[]}',
    ],
    "practitioner": [
        '{"id":"PR1","name":[{"family":"Alder"}],"identifier":[{"type":{"coding":[{"code":"MD"}]},"value":"101"}]}',
        '{"id":"PR2","name":[{"family":"Birch"}],"identifier":[{"value":"untyped"}]}',
    ],
    "practitioner_role": [
        '{"id":"RL1","practitioner":{"id":"PR1"},"organization":{"id":"OR1"}}',
        '{"id":"RL2","practitioner":{"id":"PR1"},"organization":{"id":"OR2"}}',
        '{"id":"RL3","practitioner":{"id":"PR2"},"organization":{"id":"OR99"}}',
        '{"id":"RL4","practitioner":{"id":"PR2"},"organization":{"id":"OR2"}}',
    ],
    "patient": [
        '{"id":"PA1","active":true,"gender":"female","birthDate":"2012-03-04","name":[{"family":"Cedar"}],'
        '"generalPractitioner":[{"id":"RL4"},{"id":"RL1"},{"id":"RL1"},{"id":"RL3"}],"managingOrganization":{"id":"OR1"},'
        '"identifier":[{"type":{"coding":[{"code":"MR"}]},"value":"old"},{"system":"urn:example","type":{"coding":[{"code":"MR"}]},"value":"new"},'
        '{"type":{"coding":[]},"value":"skipped"}],'
        '"link":[{"extension":[{"url":"relationship","valueCode":"MTH"}],"other":{"id":"PA2"},"type":"seealso"}],'
        '"extension":[{"url":"family","extension":[{"url":"familyId","valueId":"FA1"},{"url":"familyId","valueId":"FA2"},'
        '{"url":"ethnicity","valueCode":"E1"},{"url":"familyComposition","valueCode":"duo"},{"url":"isProband","valueBoolean":true},'
        '{"url":"status","valueBoolean":false}]}]}',
        '{"id":"PA2","active":false,"birthDate":"1985","generalPractitioner":[],"managingOrganization":{"id":"OR99"},'
        '"identifier":[],"link":[],"extension":[]}',
        '{"id":"PA3"}',
    ],
    "observation": [
        '{"id":"OB1","status":"final","subject":{"id":"PA1"},"value":{"CodeableConcept":{"coding":[{"code":"HP:0001250","display":"Seizure","system":"urn:hpo"}]}},'
        '"interpretation":[{"coding":[{"code":"POS"}]}],"performer":[{"id":"PR1"}]}',
        '{"id":"OB2","status":"final","subject":{"id":"PA2"},"interpretation":[],"performer":[{"id":"PR2"},{"id":"PR1"}]}',
        '{"id":"OB3","status":"final","subject":{"id":"PA1"},"performer":[]}',
        '{"id":"OB4","status":"final","subject":{"id":"PA1"},"value":{"CodeableConcept":{"coding":[]}},"performer":[{"id":"PR2"}]}',
    ],
    "family_history": [
        '{"id":"FM1","status":"completed","patient":{"id":"PA1"},"relationship":{"text":"aunt"},"date":"2019-01-02","note":[{"text":"similar signs"}]}',
        '{"id":"FM2","status":"completed","patient":{"id":"PA1"}}',
    ],
    "clinical_impression": [
        '{"id":"CI00001","subject":{"id":"PA1"},"status":"completed","effective":{"dateTime":"2019-01-02"},"assessor":{"id":"RL1"},'
        '"extension":[{"url":"age","valueAge":{"value":6}}],'
        '"investigation":[{"item":[{"uri":"OB1"},{"uri":"OB1"},{"uri":"OB2"},{"uri":"OB3"},{"uri":"FM1"}]},{"item":[{"uri":"OB4"}]}]}',
        '{"id":"CI00002","subject":{"id":"PA1"},"status":"completed","assessor":{"id":"RL3"}}',
        '{"id":"CI000010","subject":{"id":"PA2"},"status":"in-progress","assessor":{"id":"RL4"},'
        '"extension":[{"url":"other"},{"url":"age","valueAge":{"value":34}}]}',
    ],
    "service_request": [
        '{"id":"SR1","status":"active","intent":"order","authoredOn":"2019-01-03","subject":{"id":"PA1"},"specimen":[{"id":"SP1"}],'
        '"requester":{"id":"RL2"},"extension":[{"valueReference":{"reference":"ClinicalImpression/CI00001"}}]}',
        '{"id":"SR2","subject":{"id":"PA1"},"requester":{"id":"RL1"},"extension":[{"valueReference":{"reference":"ClinicalImpression/CI00002"}}]}',
        '{"id":"SR3","subject":{"id":"PA2"},"requester":{"id":"RL1"},"extension":[{"valueReference":{"reference":"ClinicalImpression/CI000010"}}]}',
    ],
    "specimen": [
        '{"id":"SP1","subject":{"id":"PA1"},"status":"available","request":[{"id":"SR1"}],'
        '"container":[{"identifier":[{"value":"a"},{"value":"b"}]},{"identifier":[{"value":"c"}]}],"type":{"text":"blood"}}',
        '{"id":"SP2","subject":{"id":"PA1"},"type":{"text":"DNA"},"parent":[{"id":"SP1"}]}',
        '{"id":"SP3","subject":{"id":"PA1"},"parent":[{"id":"SP2"}]}',
        '{"id":"SP4","subject":{"id":"PA99"},"parent":[]}',
    ],
    "patient_group": [
        '{"id":"GR1","member":[{"entity":{"id":"PA1"}},{"entity":{"id":"PA2"}}]}',
        '{"id":"GR2","member":[{"entity":{"id":"PA1"}}]}',
    ],
    "research_study": [
        '{"id":"ST1","title":"Cohort A","enrollment":[{"id":"GR1"},{"id":"GR2"},{"id":"GR99"}]}',
        '{"id":"ST2","title":"Cohort B","enrollment":[]}',
    ],
}


def with_meta(record: str) -> str:
    return "{" + META + "," + record[1:]


def frame(spark: SparkSession, name: str, records: list[str]):
    rdd = spark.sparkContext.parallelize([with_meta(r) for r in records], 2)
    return spark.read.schema(schemas.ALL_SCHEMAS[name]).json(rdd)


def golden_tables(spark: SparkSession, extra: dict[str, list[str]] | None = None) -> FrameTables:
    records = {k: list(v) for k, v in RECORDS.items()}
    for k, v in (extra or {}).items():
        records.setdefault(k, []).extend(v)
    return FrameTables(spark, {name: frame(spark, name, recs) for name, recs in records.items()})

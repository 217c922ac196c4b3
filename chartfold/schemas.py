"""Declared schemas of the eleven resource exports and the raw delta lines.

Every reader applies these instead of inferring a schema, so a column that a
file lacks reads as null, types are stable between runs, and no extra pass over
the data is spent on inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
B = T.BooleanType()
D = T.DoubleType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _array(t: T.DataType) -> T.ArrayType:
    return T.ArrayType(t, True)


REF = _struct(("id", S), ("resourceType", S))
CODING = _struct(("code", S), ("display", S), ("system", S))
CONCEPT = _struct(("coding", _array(CODING)), ("text", S))
NAMES = _array(
    _struct(
        ("family", S),
        ("given", _array(S)),
        ("prefix", _array(S)),
        ("suffix", _array(S)),
        ("use", S),
    )
)
IDENTS = _array(_struct(("system", S), ("type", CONCEPT), ("value", S)))
NOTES = _array(_struct(("text", S)))
WHEN = _struct(("dateTime", S))
META = _struct(("versionId", S), ("lastUpdated", TS))


def _resource(*fields: tuple[str, T.DataType]) -> T.StructType:
    return _struct(("id", S), ("meta", META), *fields)


ORGANIZATION = _resource(("name", S), ("alias", _array(S)))

PRACTITIONER = _resource(("name", NAMES), ("identifier", IDENTS), ("gender", S))

PRACTITIONER_ROLE = _resource(
    ("active", B),
    ("practitioner", REF),
    ("organization", REF),
    ("code", _array(CONCEPT)),
)

LINK = _struct(
    ("extension", _array(_struct(("url", S), ("valueCode", S)))),
    ("other", REF),
    ("type", S),
)
FAMILY_EXTENSION = _struct(
    ("url", S),
    ("extension", _array(_struct(("url", S), ("valueBoolean", B), ("valueCode", S), ("valueId", S)))),
)

PATIENT = _resource(
    ("active", B),
    ("gender", S),
    ("birthDate", S),
    ("name", NAMES),
    ("generalPractitioner", _array(REF)),
    ("managingOrganization", REF),
    ("identifier", IDENTS),
    ("link", _array(LINK)),
    ("extension", _array(FAMILY_EXTENSION)),
)

OBSERVATION = _resource(
    ("status", S),
    ("code", CONCEPT),
    ("subject", REF),
    ("effective", WHEN),
    ("value", _struct(("CodeableConcept", CONCEPT))),
    ("note", NOTES),
    ("interpretation", _array(CONCEPT)),
    ("performer", _array(REF)),
)

CLINICAL_IMPRESSION = _resource(
    ("subject", REF),
    ("status", S),
    ("effective", WHEN),
    ("assessor", REF),
    ("extension", _array(_struct(("url", S), ("valueAge", _struct(("value", D), ("unit", S)))))),
    ("investigation", _array(_struct(("code", CONCEPT), ("item", _array(_struct(("uri", S))))))),
)

FAMILY_HISTORY = _resource(
    ("status", S),
    ("patient", REF),
    ("relationship", CONCEPT),
    ("date", S),
    ("note", NOTES),
)

SERVICE_REQUEST = _resource(
    ("status", S),
    ("intent", S),
    ("authoredOn", S),
    ("code", CONCEPT),
    ("subject", REF),
    ("specimen", _array(REF)),
    ("requester", REF),
    ("extension", _array(_struct(("url", S), ("valueReference", _struct(("reference", S)))))),
)

SPECIMEN = _resource(
    ("subject", REF),
    ("status", S),
    ("request", _array(REF)),
    ("container", _array(_struct(("identifier", IDENTS)))),
    ("type", CONCEPT),
    ("parent", _array(REF)),
    ("receivedTime", S),
)

PATIENT_GROUP = _resource(("name", S), ("member", _array(_struct(("entity", REF)))))

RESEARCH_STUDY = _resource(("title", S), ("status", S), ("enrollment", _array(REF)))

EXPORT_LINES = _struct(
    ("line_id", T.LongType()),
    ("resource_file", S),
    ("received", TS),
    ("line", S),
)

# Table name -> declared schema of the eleven resource exports.
RESOURCE_SCHEMAS: dict[str, T.StructType] = {
    "organization": ORGANIZATION,
    "practitioner": PRACTITIONER,
    "practitioner_role": PRACTITIONER_ROLE,
    "patient": PATIENT,
    "observation": OBSERVATION,
    "clinical_impression": CLINICAL_IMPRESSION,
    "family_history": FAMILY_HISTORY,
    "service_request": SERVICE_REQUEST,
    "specimen": SPECIMEN,
    "patient_group": PATIENT_GROUP,
    "research_study": RESEARCH_STUDY,
}

ALL_SCHEMAS: dict[str, T.StructType] = {**RESOURCE_SCHEMAS, "export_lines": EXPORT_LINES}


def with_text_meta(schema: T.StructType) -> T.StructType:
    """The schema as raw JSON carries it: ``meta.lastUpdated`` is text there.

    The JSON reader is given this variant and the instant is parsed afterwards,
    so one malformed timestamp does not reject a whole line.
    """
    fields = []
    for f in schema.fields:
        if f.name == "meta":
            fields.append(T.StructField("meta", _struct(("versionId", S), ("lastUpdated", S)), True))
        else:
            fields.append(f)
    return T.StructType(fields)


# Which declared schema the raw lines of each delta file follow.
LINE_SCHEMAS: dict[str, T.StructType] = {
    "pt": with_text_meta(PATIENT).add("resourceType", S),
    "obs": with_text_meta(OBSERVATION).add("resourceType", S),
}

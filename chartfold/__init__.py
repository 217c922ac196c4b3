"""Fold FHIR resource exports into one nested, search-ready document per patient, on Spark.

Subpackages:

- ``sources``: declared-schema readers for Parquet tables and NDJSON dumps.
- ``functions``: column expressions for nested FHIR fields, dates and names.
- ``operators``: generic DataFrame operators (one row per id, nest joins,
  nested-column drop, graph and similarity operators, sketches).
- ``plans``: the resource projections, enrichment joins, patient documents,
  data-quality and analytics reports, and the bulk export.
- ``streaming``: Structured Streaming jobs over the delta export.
"""

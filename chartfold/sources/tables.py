"""Readers for resource exports: Parquet tables or newline-delimited JSON dumps.

Each reader applies the declared schema of its resource, so nested columns are
typed the same way on every run and a column missing from a file is null.
Column pruning and filter pushdown reach the Parquet scan because the readers
only declare the plan; the operators select what they need.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chartfold import schemas

#: File names, without extension, that dumps of the record server bear.
DUMP_NAMES = {
    "patient": "pt",
    "practitioner": "pr",
    "practitioner_role": "prr",
    "organization": "org",
    "observation": "obs",
    "clinical_impression": "ci",
    "family_history": "fmh",
    "service_request": "sr",
    "specimen": "sp",
    "patient_group": "group",
    "research_study": "study",
}


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read one export at ``path`` under ``schema``.

    ``fmt`` is ``parquet`` or ``json`` (newline-delimited). For JSON the reader
    is permissive by default: a malformed line becomes a row of nulls. Pass
    ``mode="FAILFAST"`` to stop at the first malformed line instead.
    """
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("mode", mode).json(path)
    return reader.format(fmt).load(path)


def scan_ndjson(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    mode: str = "PERMISSIVE",
    corrupt_column: str = "_corrupt_record",
) -> DataFrame:
    """Read a newline-delimited JSON dump with all its columns.

    With a declared ``schema`` the malformed lines stay visible: their raw text
    is kept in ``corrupt_column`` and every other field is null. Without a
    schema Spark infers one, which costs an extra pass over the data and should
    be kept for exploration.
    """
    reader = spark.read.option("mode", mode)
    if schema is None:
        return reader.json(path)
    if mode == "PERMISSIVE" and corrupt_column not in schema.fieldNames():
        schema = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType(), True)])
    return reader.schema(schema).option("columnNameOfCorruptRecord", corrupt_column).json(path)


def scan_columns(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str]) -> DataFrame:
    """``columns`` of a line-delimited dump under the caller's own ``schema``, in the order given.

    Fields that the library does not declare are kept, one that no line holds
    is null, and every row stays, repeated ones and older versions too.
    """
    return read_table(spark, path, schema, "json").select(*columns)


class ResourceTables:
    """Lazily opened resource exports stored under one folder.

    Table ``name`` is read from ``<base>/<name>.<ext>``, or where there is none
    from the file that a server dump has for it (``pt.ndjson`` for ``patient``).
    ``declared`` replaces the library's schema of the tables it names, to keep
    fields that the library does not declare. Each table is opened once per
    instance, so the operators that share a table also share its scan in the plan.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        fmt: str = "parquet",
        ext: str | None = None,
        declared: Mapping[str, T.StructType] | None = None,
    ):
        self.spark = spark
        self.base = base.rstrip("/")
        self.fmt = fmt
        self.ext = ext if ext is not None else {"parquet": "parquet", "json": "ndjson"}.get(fmt, fmt)
        self.schemas = {**schemas.ALL_SCHEMAS, **(declared or {})}

    def path(self, name: str) -> str:
        return os.path.join(self.base, f"{name}.{self.ext}")

    def table(self, name: str) -> DataFrame:
        try:
            return read_table(self.spark, self.path(name), self.schemas[name], self.fmt)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND" or name not in DUMP_NAMES:
                raise
        return read_table(self.spark, self.path(DUMP_NAMES[name]), self.schemas[name], self.fmt)

    @cached_property
    def organization(self) -> DataFrame:
        return self.table("organization")

    @cached_property
    def practitioner(self) -> DataFrame:
        return self.table("practitioner")

    @cached_property
    def practitioner_role(self) -> DataFrame:
        return self.table("practitioner_role")

    @cached_property
    def patient(self) -> DataFrame:
        return self.table("patient")

    @cached_property
    def observation(self) -> DataFrame:
        return self.table("observation")

    @cached_property
    def clinical_impression(self) -> DataFrame:
        return self.table("clinical_impression")

    @cached_property
    def family_history(self) -> DataFrame:
        return self.table("family_history")

    @cached_property
    def service_request(self) -> DataFrame:
        return self.table("service_request")

    @cached_property
    def specimen(self) -> DataFrame:
        return self.table("specimen")

    @cached_property
    def patient_group(self) -> DataFrame:
        return self.table("patient_group")

    @cached_property
    def research_study(self) -> DataFrame:
        return self.table("research_study")

    @cached_property
    def export_lines(self) -> DataFrame:
        return self.table("export_lines")


class FrameTables(ResourceTables):
    """Resource tables supplied as DataFrames, for tests and callers with their own sources."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        super().__init__(spark, "")
        self._frames = frames

    def table(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        return self.spark.createDataFrame([], schemas.ALL_SCHEMAS[name])

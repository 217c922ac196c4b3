"""Command line: build the patient documents of one export folder and write them as bulk files.

    spark-submit --py-files chartfold.zip -m chartfold <input folder> <output folder> [--format parquet|json] [--buckets N]

The input folder holds one export per resource (``<table>.parquet``, or
``<table>.ndjson`` with ``--format json``; the short file names of server dumps,
such as ``pt.ndjson``, are found too). The output folder receives the
bulk-load files bucket by bucket with a manifest of committed buckets, so the
same command can be started again after a failure and finishes the export
without writing any document twice.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from chartfold.plans import export as X
from chartfold.plans.documents import DocumentParts, documents_from_parts
from chartfold.sources.tables import ResourceTables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chartfold", description=__doc__.splitlines()[0])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--buckets", type=int, default=64)
    parser.add_argument("--index", default=X.INDEX)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("chartfold-export").getOrCreate()
    tables = ResourceTables(spark, args.input, fmt=args.format)
    records = X.bulk_records(documents_from_parts(DocumentParts(tables)), index=args.index)
    X.export_resumable(spark, records, args.output, buckets=args.buckets)


if __name__ == "__main__":
    main()

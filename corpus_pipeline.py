"""A raw corpus made ready for training, in stages that each write their result.

Every stage works on all that the one before kept. Its result is written to the
shared checkpoint folder and read back before the next one starts, so a stopped
run or a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartfold.llm.bpe import encode_texts
from chartfold.llm.decontamination import find_benchmark_text
from chartfold.llm.jobs import ranks_path
from chartfold.llm.line_dedup import drop_repeated_lines
from chartfold.llm.near_dedup import drop_near_duplicates
from chartfold.llm.quality import score_quality, train
from chartfold.operators.storage import materialize

#: Chance to be a good document below which one is rejected.
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the line classifier scores low."""
    field = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = score_quality(docs, field, score="quality score", keep=docs.columns)
    return scored.where(F.col("quality score") >= LEAST_QUALITY).select(docs.columns)


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first of like lines; documents that have no text left go."""
    left = drop_repeated_lines(docs).where(F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def keep_one_of_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_duplicates(docs).select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold a passage of a benchmark item."""
    found = find_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), keep=docs.columns)
    return found.where("n_hit = 0").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into token ids."""
    return encode_texts(docs, ranks_path(), keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", keep_first_lines),
    ("near-duplicate documents", keep_one_of_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

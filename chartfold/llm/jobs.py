"""The corpus operators applied to a folder of tables, one function per job.

Each takes the session and a folder holding ``<table>.parquet`` and covers the
whole table, every text from its first to its last byte.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartfold.llm import alignment, bpe, decontamination, html_text, license_scan, line_dedup, near_dedup, periodic_runs, quality, repeated_spans, sharding, topk, wavelet
from chartfold.operators.storage import ensure_checkpoint_dir


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def ranks_path(tokenizers: str | None = None) -> str:
    """The byte-level BPE ranks in a tokenizer folder, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode its token ids again, and return digests of both."""
    ranks = ranks_path(tokenizers)
    encoded = bpe.encode_texts(_read(spark, folder, "documents"), ranks, keep=["doc_id"])
    decoded = bpe.decode_ids(encoded, ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document holds, and from which items."""
    docs, benchmark = _read(spark, folder, "documents"), _read(spark, folder, "benchmark")
    found = decontamination.find_benchmark_text(docs, benchmark, keep=["doc_id"])
    items = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def balanced_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Place every document in one of 40 shards of nearly equal bytes; a group of equal texts lies in one shard unless it is large."""
    text = F.coalesce("text", F.lit(""))
    copies_first = F.xxhash64(text).bitwiseAND(F.lit(-1 << 32)) + F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 32) - 1))
    size = F.octet_length(text).cast("bigint") + 16
    placed = sharding.shard_rows(_read(spark, folder, "documents"), shards, size, copies_first, together=32)
    return placed.select(
        "doc_id",
        size.alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector with all others."""
    values = F.col("embedding").cast("array<double>")
    usable = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(values, lambda x: F.floor(x * 256).cast("bigint"))
    vectors = _read(spark, folder, "embeddings").where(usable).select("vec_id", whole.alias("vector"))
    return topk.top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, 5)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and whether it is the one to keep."""
    groups = near_dedup.link_near_duplicates(_read(spark, folder, "documents"), size=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur elsewhere too."""
    cut = repeated_spans.remove_repeated_spans(_read(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, and its length in characters."""
    texts = html_text.extract_text(_read(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model that never saw a fifth of the labels."""
    docs, held_out = _read(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    field = quality.train(docs, _read(spark, folder, "labels").where(~held_out))
    scored = quality.score_quality(docs, field, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, and where."""
    found = license_scan.find_licenses(_read(spark, folder, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def first_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with only the first of like lines in the corpus, and how many lines it had and kept."""
    return line_dedup.drop_repeated_lines(_read(spark, folder, "documents")).select("doc_id", "n_lines", "n_kept", "text")


#: Put after every document in the token files.
END_ID = 1


def stored_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to searchable files, read these back, and return where each document lies."""
    path = f"{ensure_checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    wavelet.write_tokens(_read(spark, folder, "documents"), path, tokenizer, END_ID)
    size = (F.octet_length("ids") / 4).cast("bigint")
    return wavelet.read_tokens(spark, path).select("doc_id", "start", size.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs, the one that repeats most often, and digests of all runs and of the text without them."""
    found = periodic_runs.find_runs(docs, keep=["doc_id"])
    # Compared as whole numbers: a repeats more often than b if a.length / a.period > b.length / b.period.
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    most = F.reduce("runs", F.get("runs", 0), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in every document, weighed by the whole corpus."""
    pieces = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = alignment.align_tokens(_read(spark, folder, "documents"), ranks_path(tokenizers), pieces, keep=["doc_id"])
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("alignment").cast("binary"), 256)).otherwise("")
    return aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", F.col("weight").alias("count_sum"), digest.alias("groups_sha256")
    )

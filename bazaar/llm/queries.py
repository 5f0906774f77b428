"""Each operator applied to the tables under one folder, with the parameters used in production.

Every function takes the session and the folder, and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import (
    collocations,
    decontamination,
    fingerprints,
    manifest,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    secrets,
    sharding,
    token_counts,
    token_files,
    url_filters,
)
from bazaar.sources.storage import new_run_dir
from bazaar.sources.tables import table_path

#: Documents of more tokens don't fit a training sequence.
SEQUENCE_TOKENS = 2048


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_path() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of every document, and which one of each class to keep."""
    return near_duplicates.near_duplicate_classes(read(spark, root, "documents")).drop("row_key")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.benchmark_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes from every document, in training order."""
    return mixing.mixed_sizes(read(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return sharding.shard_documents(docs).select("doc_id", F.octet_length("text").alias("n_bytes"), "shard", "shard_bytes", "shard_rows")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether every document passes the quality rules, with the counts they rest on."""
    return quality_rules.judge_quality(read(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds a training sequence."""
    counts = token_counts.token_counts(read(spark, root, "documents"), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The learned quality score of every document."""
    return quality_classifier.quality_scores(read(spark, root, "documents"), read(spark, root, "labels"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether every page's address is allowed or blocked, and by which site rule."""
    rules = url_filters.SITE_RULES + [url_filters.word_rule("block", word) for word in url_filters.BLOCKED_WORDS]
    return url_filters.judge_urls(read(spark, root, "pages"), rules)


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corpus as token files in a fresh folder, and reads every document's place in them back."""
    folder = new_run_dir(spark, "token_files")
    parts = token_files.write_token_files(read(spark, root, "documents"), tokenizer_path(), folder)
    return token_files.read_token_files(parts, folder)


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: counts, a digest of named ones and keys, and all spans.

    The source of a document is its owner; documents of a source in one
    language stand for a repository.
    """
    found = secrets.scan_secrets(read(spark, root, "documents"), F.col("source"), F.struct("source", "lang"))
    named = F.filter("spans", lambda s: s["order"] < 3)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["order"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secrets.listed(named), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
        F.size("live").cast("bigint").alias("n_live"),
    )


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a Merkle tree, and whether the tree finds texts that changed afterwards.

    Each language has a subtree.  To show that the proof works, the texts of a
    fixed third of the documents are checked in lower case.
    """
    docs = read(spark, root, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lowered = F.translate("text", capitals, capitals.lower())
    leaves = docs.select(
        "doc_id",
        "lang",
        manifest.record_digest([*columns, F.col("text")]).alias("leaf"),
        F.when(changed, manifest.record_digest([*columns, lowered])).alias("changed_leaf"),
    )
    tree = manifest.merkle_manifest(leaves, "lang", ["doc_id"])
    folded = manifest.folded(F.coalesce("changed_leaf", "leaf"), F.col("path"))
    checked = tree.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document, and how it compares with an edited text's and another document's."""
    return fingerprints.edited_fingerprints(read(spark, root, "documents"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations.collocations(read(spark, root, "documents"))

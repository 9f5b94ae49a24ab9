"""Report queries that run each operator with default settings on a folder of Parquet tables."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.llm import secret_scan
from matricula.llm.decontamination import find_contamination
from matricula.llm.line_dedup import drop_common_lines
from matricula.llm.mixing import MixConfig, allocate_copies
from matricula.llm.quality import evaluate_quality
from matricula.llm.simhash import group_near_duplicates
from matricula.llm.spans import summarize_spans
from matricula.llm.substring_dedup import drop_repeated_passages
from matricula.llm.token_output import read_tokens, write_tokens
from matricula.llm.tokenizing import Encoding
from matricula.llm.warc import read_warc, write_warc
from matricula.sources.scratch import create_scratch_folder

# Target 1.5 times the corpus word count, with at most two copies of any document.
DEFAULT_MIX = MixConfig(weights=(5, 2, 1), volume=1.5, max_copies=2)

# Placeholder, since the pages table has no fetch timestamp.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1)


def load_default_encoding(tokenizer_folder: str | None = None) -> Encoding:
    """Load the word-level BPE tokenizer with end id 1. The folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Encoding.load(path, end_id=1, by_word=True)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report which documents contain which benchmark items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the default mix."""
    return allocate_copies(read_table(spark, folder, "documents"), DEFAULT_MIX)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to token files and read back each document's location and checksum."""
    output = create_scratch_folder(spark, "tokens").location
    write_tokens(
        read_table(spark, folder, "documents"), output, load_default_encoding()
    )
    return read_tokens(spark, output, with_ids=False)


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files and read back each page's record."""
    output = create_scratch_folder(spark, "archive").location
    write_warc(read_table(spark, folder, "pages"), output, UNKNOWN_CAPTURE_TIME)
    return read_warc(spark, output, with_payload=False)


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's boilerplate line count and a digest of the remaining text."""
    cleaned = drop_common_lines(read_table(spark, folder, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's statistics and whether it passes the quality filter."""
    return evaluate_quality(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words per document repeat an earlier passage, and a digest of the rest."""
    cleaned = drop_repeated_passages(read_table(spark, folder, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report the locations of credentials in each document."""
    findings = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    kinds = [rule.kind for rule in secret_scan.RULES]
    return findings.select("doc_id", *summarize_spans(F.col("spans"), kinds))

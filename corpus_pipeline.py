"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns, regardless of their names. Empty input
produces empty output. See each stage's operator for how it handles nulls, ties and duplicates.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from matricula.llm.decontamination import decontaminate
from matricula.llm.mixing import mix_sources
from matricula.llm.quality import filter_quality
from matricula.llm.queries import DEFAULT_MIX, read_table, load_default_encoding
from matricula.llm.simhash import drop_near_duplicates
from matricula.llm.token_output import read_tokens, write_tokens
from matricula.session import start_session
from matricula.sources.scratch import IterationCheckpointer, create_scratch_folder


def keep_typical(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short or repetitive documents and outliers within each language and source."""
    return filter_quality(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, width=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), width=5, threshold=0.8
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the default source mix. Repeated documents keep their ID."""
    return mix_sources(docs, DEFAULT_MIX)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows to token files, then read back each row's location and checksum.

    If ``output`` is omitted, the files are temporary and last only until the application exits.
    """
    output = output or create_scratch_folder(spark, "tokens").location
    write_tokens(docs, output, load_default_encoding())
    return read_tokens(spark, output, with_ids=False)


STAGES = [
    ("quality_rules", keep_typical),
    ("near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each intermediate result is checkpointed as Parquet to the cluster's shared directory for the
    next stage to read, at which point the previous checkpoint is deleted.
    """
    *transform_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with IterationCheckpointer("corpus") as checkpointer:
        for _, transform in transform_stages:
            docs = checkpointer.store(transform(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir, output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for the token files")
    arguments = parser.parse_args()
    written = run(start_session(), arguments.tables, arguments.output)
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()

"""Corpus pipeline: filter, deduplicate, decontaminate, mix and encode documents into token files.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last return unmodified rows of ``documents`` with the full schema. Every stage returns
an empty DataFrame for empty input.

To persist the token files: ``spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgemart.llm.decontamination import drop_contaminated
from forgemart.llm.mixing import resample
from forgemart.llm.near_duplicates import drop_near_duplicates
from forgemart.llm.quality import drop_low_quality
from forgemart.llm.queries import (
    build_mixture_config,
    read,
    read_benchmark,
    round_trip_token_files,
)
from forgemart.session import build_session
from forgemart.sources.scratch import materialize_step


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target weights. A null language or source is its own leaf in the mixture."""
    return resample(docs, build_mixture_config())


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each row, repeats included, to token files; return its location, length and checksum."""
    return round_trip_token_files(docs, output_dir)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet.

    Token files are written to ``output_dir``. Without it, they last until the application exits.
    """
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_kwargs = {"output_dir": output_dir} if stage is encode else {}
        docs = materialize_step(
            spark, partial(stage, spark, docs, sf_dir, **stage_kwargs)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token files")
    arguments = parser.parse_args()
    written = run(build_session(), arguments.tables, arguments.output)
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()

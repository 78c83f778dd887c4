"""Preparation of a training corpus from the table of documents, stage by stage.

Each stage takes the session, the documents that the stage before kept and the folder of the
input tables. Its result is written as Parquet and read again before the next stage begins.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tidelake.llm.decontamination import drop_contaminated
from tidelake.llm.language_id import keep_identified
from tidelake.llm.mixing import mixed_documents
from tidelake.llm.near_duplicates import drop_near_duplicates
from tidelake.llm.sharding import shard_by_size
from tidelake.llm.storage import discard, recorded, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_intermediate: list[str] = []


def tidy(stage: Stage) -> Stage:
    """The stage, deleting what the stage before it stored on its way: that one's result is written by now."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        discard(spark, _intermediate)
        with recorded(_intermediate):
            return stage(spark, docs, sf_dir)

    return run_stage


@tidy
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return keep_identified(docs)


@tidy
def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


@tidy
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@tidy
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources in their target proportions: documents of wanted sources repeat, others thin out."""
    return mixed_documents(docs)


@tidy
def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard and their place in it."""
    return shard_by_size(docs)


STAGES = [
    ("language", identify_language),
    ("near-duplicates", drop_copies),
    ("decontamination", decontaminate),
    ("mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs

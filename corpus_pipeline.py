"""From raw documents to the shards of a training corpus.

Each stage takes the documents that the one before it kept. Its result is
written to the shared folder and read back, so a stage that loses executors
repeats its own work only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caregrid.llm.decontaminate import without_benchmark
from caregrid.llm.jaccard_join import one_per_class
from caregrid.llm.mixing import mix_documents
from caregrid.llm.quality_model import good_documents
from caregrid.llm.sharding import assign_shards
from caregrid.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_class(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents so that the sources reach their target weights; one that
    is taken twice is there twice."""
    return mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the shard that each document goes to."""
    return assign_shards(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("mixing to target weights", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    path = scratch_path(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{path}/{place}")
        docs = spark.read.parquet(f"{path}/{place}")
    return docs

"""From raw documents to packed training sequences, in stages that are each stored before the next."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.contamination import drop_contaminated
from roadlens.llm.packing import pack_documents
from roadlens.llm.queries import toxicity_model
from roadlens.llm.simhash import drop_near_duplicates
from roadlens.llm.substring import remove_repeated_passages
from roadlens.llm.toxicity import drop_toxic
from roadlens.session import work_path
from roadlens.sources.landed import read_table


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the lexicon, learned from the labels in ``folder``, holds for toxic."""
    return drop_toxic(docs, toxicity_model(spark, folder))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds too; ``n_chars`` follows the text."""
    cut = remove_repeated_passages(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold items of the benchmark in ``folder``."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents out in training sequences, with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_texts),
    ("near_duplicates", drop_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents in ``folder``; each result stays below the shared folder."""
    root = work_path(spark, "corpus", uuid.uuid4().hex)
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs

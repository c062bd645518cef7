"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes (spark, docs, data_dir) and returns
what the next one works on; ``run`` applies them to the documents of a folder and
keeps the result of every step as a table, so a lost step is repeated by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import decontamination, packing, pseudonyms, similarity_join, toxicity
from postlens.llm.columns import all_of
from postlens.llm.encoder import tokenizer_path
from postlens.sources.feed import table_path
from postlens.sources.sinks import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not call toxic."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", F.col("toxic").alias("label"))
    weights = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.drop_toxic(docs, weights)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80 % or more."""
    return similarity_join.keep_one(docs, words=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def replace_private_values(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data and secrets."""
    return pseudonyms.pseudonymise(docs, key="postlens").select(*all_of(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("private_values", replace_private_values),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name)
    return docs

"""The operators applied to the corpus tables of a folder.

Each job takes (spark, data_dir) and returns one row per document or piece. The
tokenizer files lie in ``tokenizers``, or else where TOKENIZER_DIR says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (
    decontamination, fingerprints, language_model, manifest, packing, pseudonyms, repeated_lines, sharding,
    similarity_join, token_counts, token_files, toxicity, whitening,
)
from postlens.llm.encoder import tokenizer_path
from postlens.sources.feed import table_path
from postlens.sources.sinks import new_output_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, data_dir, "benchmark"))
    listed = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(listed, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def token_limits(spark: SparkSession, data_dir: str, limit: int = 512, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``limit`` tokens."""
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizers))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 90 % or more."""
    return similarity_join.near_duplicates(_table(spark, data_dir, "documents"))


def encoded_corpus(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Writes the token ids of all documents as files and lists what the files hold."""
    folder = new_output_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizers), folder)
    return token_files.read_token_files(spark, folder)


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document, of an edited form, and how alike they are."""
    return fingerprints.compare_edited(_table(spark, data_dir, "documents"))


def sharded_corpus(spark: SparkSession, data_dir: str, limit: int = sharding.SHARD_BYTES) -> DataFrame:
    """Writes the documents as shards of at most ``limit`` bytes and lists what each shard holds."""
    folder = new_output_dir(spark, "shards")
    sharding.write_shards(_table(spark, data_dir, "documents"), folder, limit)
    return spark.read.parquet(folder).select("doc_id", "shard", "n_bytes", "shard_bytes")


def _part(parts: int) -> Column:
    """Which of ``parts`` parts a document belongs to, by its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(0))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    weights = toxicity.train(docs.join(labels.where(_part(5) != 0), "doc_id"))
    rated = toxicity.score(docs, weights)
    return rated.select("doc_id", (_part(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def corpus_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of the others; a seventh is held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    fitted = language_model.fit(docs.where(_part(7) != 2))
    rated = language_model.score(docs, fitted)
    return rated.select("doc_id", (_part(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(fitted.total).cast("long").alias("train_tokens"), "base_score", "score")


def private_values(spark: SparkSession, data_dir: str, key: str = "postlens") -> DataFrame:
    """Every document with pseudonyms in place of personal data and secrets, and where they stand."""
    return pseudonyms.pseudonymise(_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses to later documents, and a checksum of the rest."""
    kept = repeated_lines.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 16 strongest components of all embeddings."""
    return whitening.whiten(_table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def checked_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, tried on a copy in which half of them have lost their line feeds."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    *others, text = map(F.col, docs.columns)
    altered = F.when(_part(2) == 0, F.translate(text, "\n", "")).otherwise(text)
    leaves = docs.select("doc_id", "source", manifest.row_digest(*others, text).alias("leaf"), manifest.row_digest(*others, altered).alias("copied_leaf"))
    proven = manifest.prove(leaves, group="source", order=["doc_id"])
    tried = proven.select("row.doc_id", "row.leaf", "subroot", "root", manifest.path_digest(F.col("path")).alias("proof_sha256"), manifest.folded(F.col("row.copied_leaf"), F.col("path")).alias("folded_root"))
    return tried.withColumn("verified", F.col("folded_root") == F.col("root"))

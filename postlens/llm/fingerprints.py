"""MinHash fingerprints of documents, and near duplicates found by them.

A text's shingles of five words are hashed, and a number of universal hash
permutations each keep their smallest value. The share of equal places in two
fingerprints estimates the Jaccard likeness of the shingle sets. Fingerprints take
one byte a permutation, which costs little precision and keeps them short.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm import similarity_join
from postlens.llm.columns import free_name
from postlens.llm.text_arrays import min_hashes, mix, permutations, shingle_hashes, stretches, word_hashes
from postlens.sources.sinks import stage

WORDS, PERMUTATIONS, LIKENESS = 5, 128, 0.8
#: Permutations a band: two texts of likeness 0.8 share one of the 32 bands but for a chance of 1 in ten million.
BAND = 4


def fingerprints(texts: pa.Array, words: int = WORDS) -> np.ndarray:
    """One row of PERMUTATIONS bytes a text. A text without words has 255 everywhere."""
    by = permutations(PERMUTATIONS)
    out = np.zeros((len(texts), PERMUTATIONS), np.uint8)
    for row, data, offsets in stretches(texts):
        shingles, first = shingle_hashes(*word_hashes(data, offsets), words)
        for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
            out[row + k] = min_hashes(shingles[a:b], by) & 255
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated Jaccard likeness of each pair of rows, without matches by chance."""
    same = (a == b).mean(axis=-1)
    return np.clip((same - 1 / 256) / (1 - 1 / 256), 0, 1)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each text, of its edited form and of the next; rows of one bucket follow each other."""
    held: tuple | None = None
    for batch in batches:
        for at in range(0, len(batch), 512):
            part = batch[at : at + 512]
            texts = [t or "" for t in part["text"].to_pylist()]
            prints = fingerprints(part["text"])
            rows = list(zip(part["bucket"].to_pylist(), part["guest"].to_pylist(), part["doc_id"].to_pylist(), texts, prints))
            rows, held = ([held] if held else []) + rows, rows[-1]
            pairs = [(x, y) for x, y in zip(rows, rows[1:]) if x[0] == y[0] and not x[1]]
            if not pairs:
                continue
            half = [len(x[3]) // 2 for x, _ in pairs]
            edited = [x[3][: len(x[3]) - n] + y[3][:n] for (x, y), n in zip(pairs, half)]
            own, after = np.stack([x[4] for x, _ in pairs]), np.stack([y[4] for _, y in pairs])
            changed = fingerprints(pa.array(edited, pa.large_string()))
            columns = [
                pa.array([x[2] for x, _ in pairs], pa.int64()), pa.array([len(x[3]) for x, _ in pairs], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), pa.array([p.tobytes().hex() for p in own]),
                pa.array([p.tobytes().hex() for p in changed]), pa.array(likeness(own, changed)), pa.array(likeness(own, after))]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _EDITED.split(", ")])


_EDITED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compare_edited(docs: DataFrame) -> DataFrame:
    """How fingerprints react to edits: each text against a form whose second half is its successor's start.

    ``docs`` has doc_id and text. The successor is the next row in ascending
    doc_id order (rows without an id first, rows that share one in order of their
    texts), and the first row for the last. Null texts are empty.

    Rows are dealt into ranges of doc_id, and the first row of each range goes to
    the range before it too, so every row meets its successor in one shuffle.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)] or [0.5], 10_000)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    @F.pandas_udf("int")
    def bucket(ids: pd.Series) -> pd.Series:
        known = ids.notna()
        return pd.Series(np.where(known, np.searchsorted(cuts, ids.where(known, 0).astype("int64"), "right"), 0), dtype="int32")

    # One row a range: its smallest doc_id.
    firsts = sorted((b, low, nulls) for b, low, nulls in docs.select("doc_id").withColumn("b", bucket("doc_id")).groupBy("b").agg(F.min("doc_id"), F.bool_or(F.col("doc_id").isNull())).collect())
    before = {None if nulls else low: firsts[k - 1][0] for k, (_, low, nulls) in enumerate(firsts)}

    @F.pandas_udf("int")
    def bucket_before(ids: pd.Series) -> pd.Series:
        return pd.Series([before.get(None if i is pd.NA else int(i)) for i in ids.astype("Int64")], dtype="Int32")

    home = F.struct(F.col("b").alias("bucket"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("g").alias("bucket"), F.lit(True).alias("guest"))
    places = F.filter(F.array(home, guest), lambda p: p["bucket"].isNotNull())
    dealt = docs.withColumn("b", bucket("doc_id")).withColumn("g", bucket_before("doc_id")).select("doc_id", "text", F.inline(places))
    ordered = dealt.repartition(ranges, "bucket").sortWithinPartitions("bucket", "guest", F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    return ordered.select("bucket", "guest", "doc_id", "text").mapInArrow(_edited, _EDITED)


def _bands(shingles: np.ndarray) -> np.ndarray:
    """A number for each band of the fingerprint of a text with these shingles."""
    prints = (min_hashes(shingles, permutations(PERMUTATIONS)) & 255).astype(np.uint8)
    bands = prints.view(f"<u{BAND}").astype(np.uint64)
    return mix(bands + (np.arange(len(bands), dtype=np.uint64) << np.uint64(8 * BAND)))


def near_duplicates(docs: DataFrame, words: int = WORDS, least: float = LIKENESS) -> DataFrame:
    """One row per row of ``docs``: its columns and ``group``, shared by near duplicates.

    Texts that share a band of their fingerprints are compared by the true Jaccard
    likeness: first with two texts of each band, then, in bands that still hold
    several groups, with all texts of the others. Texts without words are in no
    group (null). If ``docs`` has a column ``group``, the new one is called ``group_``.
    """
    rows = stage(docs.withColumn("__row", F.monotonically_increasing_id()), "documents")
    found = similarity_join.near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), words, round(100 * least, 9), _bands)
    groups = found.select(F.col("doc_id").alias("__row"), F.when(F.col("n_shingles") > 0, F.col("component_id")).alias(free_name("group", docs)))
    return rows.join(groups, "__row").drop("__row")

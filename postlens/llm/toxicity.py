"""A toxicity classifier that does not learn to distrust the names of groups.

Logistic regression over hashed features that a text holds or not: its words and
their beginnings. Labelled texts that mention a group of people are also read with
the mention swapped for another group and for a neutral word. Training penalises
any change of the score between the versions, so a mention by itself ends up with
no say, while insults keep theirs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.columns import all_of, free_name
from postlens.llm.text_arrays import lanes_of, prefix_hashes, stretches, word_hashes, word_spans

#: Labelled texts a fit reads at most, chosen by a hash of their id.
MAX_LABELLED = 20_000
FEATURE_BITS = 20
#: Bytes of the word beginnings that are features, beside whole words.
BEGINNINGS = (4, 5, 6)
STEPS, RATE, RIDGE, SWAP_PENALTY = 40, 0.05, 1e-2, 1.0
#: Features of fewer labelled texts are left out.
LEAST_TEXTS = 3
#: Features whose log likelihood ratio is below this say too little to be kept.
LEAST_RATIO = 1.0
#: Weights closer to zero than this are zero.
LEAST_WEIGHT = 0.01
#: Neutral names of groups; the first word stands for none of them.
GROUPS = ("people", "women", "men", "christians", "muslims", "jews", "hindus", "atheists", "immigrants", "refugees", "gays", "lesbians", "blacks", "whites", "asians", "africans", "americans", "europeans", "mexicans", "disabled", "elderly", "foreigners")
_MENTION = re.compile(rf"\b({'|'.join(GROUPS[1:])})\b", re.IGNORECASE)


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per stretch of texts: its first row, the distinct features (of those ``wanted``), and where each row's begin."""
    for row, data, offsets in stretches(texts):
        starts, sizes, first = word_spans(data, offsets)
        of = np.repeat(np.arange(len(offsets) - 1, dtype=np.int64), np.diff(first))
        lanes = lanes_of(data)
        found = [of << FEATURE_BITS | (word_hashes(data, offsets)[0] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)]
        for size in BEGINNINGS:
            long = sizes >= size
            found.append(of[long] << FEATURE_BITS | (prefix_hashes(lanes, starts[long], size) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
        both = np.concatenate(found)
        both = np.unique(both if wanted is None else both[wanted[both & ((1 << FEATURE_BITS) - 1)]])
        yield row, both & ((1 << FEATURE_BITS) - 1), np.searchsorted(both, np.arange(len(offsets), dtype=np.int64) << FEATURE_BITS)


def _swapped(text: str, k: int) -> str:
    """``text`` with its first mentioned group, everywhere, replaced by group ``k``."""
    return _MENTION.sub(lambda m: GROUPS[k % len(GROUPS)], text)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features of each labelled text, then (``swap``) those of its versions with other groups."""
    for batch in batches:
        texts, labels = [t or "" for t in batch["text"].to_pylist()], batch["label"].to_pylist()
        rows = [(k, y, False, t) for k, (t, y) in enumerate(zip(texts, labels))]
        for k, (t, y) in enumerate(zip(texts, labels)):
            if _MENTION.search(t):
                rows += [(k, y, True, t), (k, y, True, _swapped(t, 0)), (k, y, True, t), (k, y, True, _swapped(t, 1 + len(t)))]
        out = []
        for _, found, first in features(pa.array([r[3] for r in rows], pa.large_string())):
            out += [found[a:b].astype(np.int32) for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([pa.array([r[1] for r in rows], pa.int32()), pa.array([r[2] for r in rows], pa.bool_()), pa.array([x.tobytes() for x in out], pa.binary())], ["label", "swap", "features"])


def _fit(examples: list[np.ndarray], labels: np.ndarray, versions: list[np.ndarray]) -> np.ndarray:
    """The weights (the last one is the bias) by gradient steps over all examples."""
    size, n, m = 1 << FEATURE_BITS, len(examples), len(examples) + len(versions)
    weights = np.zeros(size + 1)
    if not n:
        return weights.astype(np.float32)
    # Each feature counts by how much likelier it is in one class: rare ones have little weight to give.
    texts, toxic = np.zeros(size), np.zeros(size)
    for found, label in zip(examples, labels):
        texts[found] += 1
        toxic[found] += label
    ratio = np.log((toxic + 1) / (labels.sum() + 2)) - np.log((texts - toxic + 1) / (n - labels.sum() + 2))
    ratio[(texts < min(LEAST_TEXTS, n)) | (np.abs(ratio) < LEAST_RATIO)] = 0
    kept = [x[ratio[x] != 0] for x in examples + versions]
    # The features that are left are few: the others' memory is free from here on.
    examples.clear()
    versions.clear()
    columns, rows = np.concatenate(kept), np.repeat(np.arange(m, dtype=np.int32), [len(x) for x in kept])
    del kept
    momentum, scale = np.zeros(size + 1), np.zeros(size + 1)
    share = labels.mean()
    balance = np.where(labels == 1, 0.5 / max(share, 1e-3), 0.5 / max(1 - share, 1e-3))
    for step in range(1, STEPS + 1):
        z = np.bincount(rows, (ratio * weights[:-1])[columns], minlength=m) + weights[-1]
        pull = np.zeros(m)
        pull[:n] = balance * (1 / (1 + np.exp(-np.clip(z[:n], -30, 30))) - labels) / n
        change = SWAP_PENALTY * (z[n::2] - z[n + 1 :: 2]) / max(1, (m - n) // 2)
        pull[n::2], pull[n + 1 :: 2] = change, -change
        slope = np.append(ratio * np.bincount(columns, pull[rows], minlength=size) + RIDGE * weights[:-1], pull.sum())
        momentum, scale = 0.9 * momentum + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        weights -= RATE * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-6)
    full = np.append(ratio * weights[:-1], weights[-1]).astype(np.float32)
    full[:-1][np.abs(full[:-1]) < LEAST_WEIGHT] = 0
    return full


def train(labelled: DataFrame, most: int = MAX_LABELLED) -> np.ndarray:
    """Weights learned from ``labelled`` (doc_id, text, label 0 or 1), of which at most ``most`` rows.

    The bound keeps the fit small enough for one process; rows are chosen by a
    hash of doc_id, so the choice is the same in every run. Rows without a label
    are left out. Without any rows every text scores one half.
    """
    rows = labelled.where("label IS NOT NULL").select("doc_id", "text", F.col("label").cast("int").alias("label"))
    chosen = rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(most)
    picked = rows.join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "label")
    got = picked.mapInArrow(_examples, "label int, swap boolean, features binary").toArrow()
    found = [np.frombuffer(x.as_buffer(), np.int32) for x in got["features"]]  # views of the table's memory
    swap, labels = np.array(got["swap"].to_pylist(), bool), np.array(got["label"].to_pylist(), np.float64)
    examples, versions = [x for x, s in zip(found, swap) if not s], [x for x, s in zip(found, swap) if s]
    del got, found
    return _fit(examples, labels[~swap], versions)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: likelier toxic). Null and empty texts score by the bias alone.

    If ``docs`` has such a column, the new one is called ``score_``.
    """
    name = free_name("score", docs)
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # of fixed size, whatever the corpus

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        wanted = w[:-1] != 0
        for batch in batches:
            z = np.full(len(batch), w[-1], np.float64)
            for row, found, first in features(batch["text"], wanted):
                sums = np.concatenate([[0], np.cumsum(w[found], dtype=np.float64)])
                z[row : row + len(first) - 1] += sums[first[1:]] - sums[first[:-1]]
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))], [*names, name])

    return docs.mapInArrow(rate, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def drop_toxic(docs: DataFrame, weights: np.ndarray, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with their own columns only."""
    rated = score(docs, weights)
    return rated.where(F.col(rated.columns[-1]) < limit).select(*all_of(docs))

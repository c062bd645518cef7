"""A hashed maximum-entropy language model over words.

All words of the training texts fall into classes by their hash, about as many as there
are words in a class, so both grow with the vocabulary. A word's probability is that of its
class in its context, times the word's share of the class. The softmax over classes is
factored into a binary tree: a class is the product of the decisions on the way to its leaf.
Each decision is log-linear: it starts from the frequencies below it and adds hashed
weights for the word before, the one before that (a skip feature), and the two
together. So every word is predicted from its context, at a cost that grows with the
logarithm of the vocabulary; the number of weights grows with the vocabulary.
Words never seen in training are together one outcome.

1. Words are counted over all training texts.
2. Every learner goes once over its training texts in batches of gradient steps and
   returns its weights; they are averaged in a tree, each by how often it was used.
3. All texts are scored in numpy batches. Frequent words find their count in a
   table of fixed size, all others by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.columns import free_name
from postlens.llm.text_arrays import mix, stretches, word_hashes
from postlens.sources.sinks import stage

#: Weights for each word of the vocabulary.
SPREAD = 6
#: Words whose counts every task holds; the counts of all others are joined.
TABLE = 200_000
BATCH, RATE = 1 << 10, 0.3
#: Weights sent in one row.
SLICE = 1 << 20
_NODE, _ROW = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
END = np.uint64(0xE0F)


def tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per stretch of texts: its first row, the hashes of all words and ends, and where each row's begin."""
    for row, data, offsets in stretches(texts):
        words, first = word_hashes(data, offsets)
        ends = first[1:] + np.arange(len(first) - 1)
        out = np.full(len(words) + len(ends), END)
        inside = np.ones(len(out), bool)
        inside[ends] = False
        out[inside] = words
        yield row, out, np.concatenate([[0], ends + 1])


class Model:
    """The tree and its weights. ``mass`` has the training tokens of each leaf."""

    def __init__(self, mass: np.ndarray, distinct: int, unseen: float):
        self.mass, self.unseen = mass.astype(np.float32), unseen
        self.depth = len(mass).bit_length() - 1
        self.bias = np.zeros(len(mass), np.float32)
        for level in range(self.depth - 1, -1, -1):
            sides = np.maximum(mass.reshape(-1, 2), 1e-9)
            self.bias[1 << level : 2 << level] = np.log(sides[:, 1] / sides[:, 0])
            mass = mass.reshape(-1, 2).sum(axis=1)
        self.size = SPREAD * (distinct + 1)
        self.weights = np.zeros(0, np.float16)

    def leaves(self, words: np.ndarray) -> np.ndarray:
        return words >> np.uint64(64 - self.depth)

    def _contexts(self, words: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
        """The features of each token: last word, skipped word, both."""
        last, skip = np.full_like(words, END), np.full_like(words, END)
        last[1:], skip[2:] = words[:-1], words[:-2]
        last[first[:-1]] = END
        skip[first[:-1]] = END
        after = first[:-1] + 1
        skip[after[after < first[1:]]] = END
        return [last, mix(skip + np.uint64(1)), mix(last * np.uint64(3) + skip)]

    def log_scores(self, words: np.ndarray, first: np.ndarray, weights: np.ndarray, uses: np.ndarray | None = None) -> np.ndarray:
        """log10 of the probability of each token's leaf over its tokens in training. With ``uses``, learns ``weights``."""
        contexts, leaves = self._contexts(words, first), self.leaves(words)
        down = np.arange(self.depth, 0, -1, dtype=np.uint64)[:, None]
        out = np.zeros(len(words))
        for k in range(0, len(words), BATCH):
            cut = slice(k, k + BATCH)
            path = leaves[cut] | np.uint64(1 << self.depth)
            node, side = path >> down, (path >> (down - np.uint64(1)) & np.uint64(1)).astype(np.float32)
            z, salt = self.bias.take(node.astype(np.int64)), node * _NODE
            rows = [((((salt ^ c[cut]) * _ROW) >> np.uint64(32)) * np.uint64(self.size) >> np.uint64(32)).astype(np.int64) for c in contexts]
            for r in rows:
                z += weights.take(r)
            np.clip(z, -30, 30, out=z)
            if uses is None:
                out[cut] = -np.log1p(np.exp(np.where(side > 0, -z, z))).sum(axis=0) / np.log(10)
                continue
            step = ((side - 1 / (1 + np.exp(-z))) * np.float32(RATE)).ravel()
            for r in (r.ravel() for r in rows):
                np.add.at(uses, r, np.float32(1))
                np.add.at(weights, r, step / np.sqrt(uses.take(r) + np.float32(1)))
        return out - np.log10(np.maximum(self.mass[leaves.astype(np.int64)], 1)) + np.log10(1 - self.unseen)


@dataclass
class Fitted:
    """A trained model with the counts of its training tokens."""

    model: Model
    words: np.ndarray  # sorted hashes of the frequent words
    counts: np.ndarray  # their counts
    rare: DataFrame  # word, n: all other words
    total: int
    distinct: int


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [words for _, words, _ in tokens(batch["text"])]
        words, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])


def _short(uses: np.ndarray) -> bytes:
    """Counts in one byte each, on a logarithmic scale."""
    return np.minimum(np.rint(8 * np.log2(1 + uses)), 255).astype(np.uint8).tobytes()


def _averaged(rows: pd.DataFrame) -> pd.DataFrame:
    """The mean of some learners' weights, each by its uses."""
    total = uses = np.float32(0)
    for w, u in zip(rows["weights"], rows["uses"]):
        u = np.exp2(np.frombuffer(u, np.uint8).astype(np.float32) / 8) - 1
        total, uses = total + u * np.frombuffer(w, np.float16), uses + u
    mean = (total / np.maximum(uses, 1e-3)).astype(np.float16)
    return pd.DataFrame({"slice": [rows["slice"].iloc[0]], "weights": [mean.tobytes()], "uses": [_short(uses)]})


def fit(texts: DataFrame) -> Fitted:
    """Train on the ``text`` column of ``texts``. Null texts are empty: only their end is counted."""
    texts = texts.select("text")
    counts = stage(texts.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    total, distinct, single = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    depth = max(1, (distinct.bit_length() + 1) // 2)
    masses = counts.groupBy(F.shiftrightunsigned("word", 64 - depth).alias("leaf")).agg(F.sum("n").alias("n")).toArrow()
    mass = np.zeros(1 << depth)
    mass[masses["leaf"].to_numpy()] = masses["n"].to_numpy()
    # The least count of a frequent word, so that the table keeps its size.
    least = 1
    while counts.where(F.col("n") >= least).count() > TABLE:
        least *= 2
    table = counts.where(F.col("n") >= least).toArrow()
    words, n = table["word"].to_numpy().astype(np.uint64), table["n"].to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]
    model = Model(mass, distinct, (single + 0.5) / (total + 1))
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        model = shared.value
        weights, uses = np.zeros(model.size, np.float32), np.zeros(model.size, np.float32)
        for batch in batches:
            for _, found, first in tokens(batch["text"]):
                model.log_scores(found, first, weights, uses)
        part = TaskContext.get().partitionId() // 16
        for k in range(0, len(weights), SLICE):
            sent = weights[k : k + SLICE].astype(np.float16).tobytes(), _short(uses[k : k + SLICE])
            yield pa.RecordBatch.from_arrays([pa.array([k // SLICE], pa.int32()), pa.array([part], pa.int32()), *(pa.array([x], pa.binary()) for x in sent)], ["slice", "part", "weights", "uses"])

    # One learner a core: each sends weights for the whole vocabulary.
    learnt = texts.coalesce(context.defaultParallelism).mapInArrow(learn, "slice int, part int, weights binary, uses binary")
    schema = "slice int, weights binary, uses binary"
    means = learnt.groupBy("slice", "part").applyInPandas(_averaged, schema).groupBy("slice").applyInPandas(_averaged, schema)
    slices = dict(means.select("slice", "weights").collect())
    model.weights = np.concatenate([np.frombuffer(slices[k], np.float16) for k in sorted(slices)]) if slices else np.zeros(model.size, np.float16)
    return Fitted(model, words, n, counts.where(F.col("n") < least), total, distinct)


def score(docs: DataFrame, fitted: Fitted) -> DataFrame:
    """One row per row of ``docs``: its columns but ``text``, and n_tokens, n_known, base_score, score.

    ``score`` is the log10 probability of the text and its end, ``base_score``
    the same by add-one smoothed word frequencies. Empty and null texts are an
    end alone. In both, all words never seen are one outcome. A new column whose name is
    taken gets an underscore at its end.
    """
    kept = [c for c in docs.columns if c != "text"]
    base = fitted.total + fitted.distinct + 1
    shared = docs.sparkSession.sparkContext.broadcast((fitted.model, fitted.words, fitted.counts))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words, counts = shared.value
        weights = model.weights.astype(np.float32)
        for batch in batches:
            n, known, by_base, by_model, rare, others, other_logs = [], [], [], [], [], [], []
            for _, found, first in tokens(batch["text"]):
                logs = model.log_scores(found, first, weights)
                at = np.minimum(np.searchsorted(words, found), max(len(words) - 1, 0))
                listed = words[at] == found if len(words) else np.zeros(len(found), bool)
                count = counts[at] if len(words) else np.zeros(len(found))
                simple = np.where(listed, np.log10((count + 1) / base), 0)
                by_tree = np.where(listed, logs + np.log10(np.maximum(count, 1)), 0)
                n.append(np.diff(first))
                for out, values in ((known, listed), (by_base, simple), (by_model, by_tree)):
                    out.append(np.add.reduceat(values.astype(np.float64), first[:-1]))
                ends = np.concatenate([[0], np.cumsum(~listed)])[first]
                rare.append(np.diff(ends))
                others.append(found[~listed].astype(np.int64))
                other_logs.append(logs[~listed])
            columns = [pa.array(np.concatenate(c) if c else [], t) for c, t in ((n, pa.int64()), (known, pa.float64()), (by_base, pa.float64()), (by_model, pa.float64()))]
            pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(c) if c else [], t) for c, t in ((others, pa.int64()), (other_logs, pa.float64()))], ["word", "log"])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate([[0], *rare])), pa.int32()), pairs)
            yield pa.RecordBatch.from_arrays([batch["doc"], *columns, lists], ["doc", "n_tokens", "known", "base", "model", "rare"])

    doc = F.struct(F.monotonically_increasing_id().alias("__row"), *(F.col(f"`{c}`") for c in kept)).alias("doc")
    rows = docs.select(doc, "text")
    schema = T.StructType([rows.schema["doc"], T.StructField("n_tokens", T.LongType()), *(T.StructField(c, T.DoubleType()) for c in ("known", "base", "model")), T.StructField("rare", T.ArrayType(T.StructType([T.StructField("word", T.LongType()), T.StructField("log", T.DoubleType())])))])
    rated = stage(rows.mapInArrow(rate, schema), "scored")
    # Words outside the table are rare, or new: none of them is a hot key but a new word that repeats.
    asked = rated.select(F.col("doc.__row").alias("row"), F.inline("rare")).groupBy("row", "word").agg(F.count("*").alias("times"), F.sum("log").alias("log"))
    found = asked.join(fitted.rare, "word", "left")
    seen = F.col("n").isNotNull()
    sums = found.groupBy("row").agg(
        F.sum(F.when(seen, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(base)))).alias("more_base"),
        F.sum(F.when(seen, F.col("log") + F.col("times") * F.log10("n")).otherwise(F.col("times") * F.log10(F.lit(fitted.model.unseen)))).alias("more_model"))
    joined = rated.drop("rare").join(sums, rated["doc.__row"] == sums["row"], "left")

    def whole(a: str, b: str) -> Column:
        return F.col(a) + F.coalesce(b, F.lit(0))

    added = {
        "n_tokens": F.col("n_tokens"), "n_known": whole("known", "more_known").cast("long"),
        "base_score": whole("base", "more_base"), "score": whole("model", "more_model"),
    }
    return joined.select(*(F.col(f"doc.`{c}`") for c in kept), *(c.alias(free_name(name, docs)) for name, c in added.items()))

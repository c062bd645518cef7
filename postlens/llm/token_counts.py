"""Token counts of documents, with huge ones spread over many tasks.

A text of up to ``CHUNK`` characters is encoded whole. A longer one is cut into
chunks that overlap: each is encoded, with character offsets, from its own start
to beyond the start of the next. Neighbours splice where both see a token begin
at a proven stable place: a single space between two characters that are not
white space, before which no tokenizer of this kind looks ahead and after which
none looks back. The overlap is widened until it holds such a place. Where a
whole chunk holds none, chunks are merged and encoded again, so that in the end
every text has the count that the tokenizer gives for it in one go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.encoder import encoder
from postlens.sources.sinks import stage

CHUNK = 1 << 16
OVERLAP = 1 << 9
_STABLE = re.compile(r"(?<=\S) (?=\S)")


def _cut(text: str) -> tuple[int, int] | None:
    """The first stable place of ``text`` and the overlap that was needed to see it."""
    overlap = OVERLAP
    while True:
        found = _STABLE.search(text, 0, overlap)
        if found:
            return found.start(), overlap
        if overlap >= len(text):
            return None
        overlap *= 2


def _counter(path: str, chunk: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            short = [len(t) <= chunk for t in texts]
            ids = iter(encoder(path).encode([t for t, s in zip(texts, short) if s]))
            n = [len(next(ids)) // 4 if s else None for s in short]
            chunks = [None if s else [t[k : k + chunk] for k in range(0, len(t), chunk)] for t, s in zip(texts, short)]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(n, pa.int64()), pa.array(chunks, pa.list_(pa.string()))], ["row", "doc_id", "n_bytes", "n_tokens", "chunks"])

    return count


def _splicer(path: str):
    def splice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(path).tokenizer
        for batch in batches:
            counts = []
            for k, text, after in zip(batch["k"].to_pylist(), batch["text"].to_pylist(), batch["after"].to_pylist()):
                start, end = (0, 0) if k == 0 else _cut(text), (0, 0) if after is None else _cut(after)
                if start is None or end is None:
                    counts.append(None)
                    continue
                begins = [a for a, b in tokenizer.encode(text + (after or "")[: end[1]], add_special_tokens=False).offsets]
                start, end = start[0], len(text) + end[0]
                aligned = (k == 0 or start in begins or start + 1 in begins) and (after is None or end in begins or end + 1 in begins)
                counts.append(sum(k == 0 or b >= start for b in begins if after is None or b < end) if aligned else None)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(counts, pa.int64())], ["row", "n"])

    return splice


def count_tokens(docs: DataFrame, tokenizer: str, chunk: int = CHUNK) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes (UTF-8), n_tokens.

    ``tokenizer`` is the path of a tokenizer file that every worker can open.
    No begin, end or other special tokens are added. Null texts are empty and
    have no tokens; repeated rows are counted each for itself.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    first = stage(rows.mapInArrow(_counter(tokenizer, chunk), "row long, doc_id long, n_bytes long, n_tokens long, chunks array<string>"), "token_counts")
    done = first.where("n_tokens IS NOT NULL").select("doc_id", "n_bytes", "n_tokens")
    huge = first.where("n_tokens IS NULL").select("row", "doc_id", "n_bytes")
    parts = first.where("n_tokens IS NULL").select("row", F.posexplode("chunks").alias("k", "text"), "chunks").select("row", "k", "text", F.get("chunks", F.col("k") + 1).alias("after"))
    while not huge.isEmpty():
        spliced = parts.repartition("row", "k").mapInArrow(_splicer(tokenizer), "row long, n long")
        sums = stage(huge.join(spliced.groupBy("row").agg(F.sum("n").alias("n_tokens"), F.bool_or(F.col("n").isNull()).alias("failed")), "row"), "token_counts")
        done = done.union(sums.where("NOT failed").select("doc_id", "n_bytes", "n_tokens"))
        huge = sums.where("failed").select("row", "doc_id", "n_bytes")
        # Four neighbours become one chunk; a text that is one chunk needs no splice.
        merged = parts.join(huge.select("row"), "row", "left_semi").groupBy("row", F.floor(F.col("k") / 4).cast("int").alias("k")).agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("k", "text"))), lambda c: c["text"]), "").alias("text"))
        after = merged.select("row", (F.col("k") - 1).alias("k"), F.col("text").alias("after"))
        parts = merged.join(after, ["row", "k"], "left")
    return done

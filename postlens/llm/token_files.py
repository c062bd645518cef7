"""Token ids in files of word-aligned codes (Simple-8b).

Each 64-bit word holds a selector in its top 4 bits and, below it, as many ids as
fit at the selector's width: small ids share a word, large ones take more room.
An id too large for any width follows an escape word as a word of its own. A block
holds the words of neighbouring documents with the offset of each document's first
id, so that every block decodes by itself in a few numpy steps. Blocks are rows of
Parquet files, in ascending doc_id order over all files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.encoder import encoder
from postlens.sources.sinks import stage

#: Ids a word, by selector; each has 60 // count bits. Selector 15 is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPE = 15
#: Ids after which a block ends with the document at hand.
BLOCK = 1 << 16
_BLOCKS = "file int, block int, first_doc long, n_ids long, doc_ids array<long>, offsets array<int>, words binary"


def pack_ids(ids: np.ndarray) -> np.ndarray:
    """The code words of ``ids`` (unsigned 64-bit numbers below 2**60, or any with escapes)."""
    ids = np.asarray(ids, np.uint64)
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64)
    need = np.where(ids >> np.uint64(60), 61, np.frexp((ids >> np.uint64(8)).astype(np.float64))[1] + 8).astype(np.uint8)
    small = ids < 256
    need[small] = np.maximum(np.frexp(ids[small].astype(np.float32))[1], 1)
    # The most ids that fit one word, at each place: ``top`` is the widest id of the next ``run``.
    choice, top, run = np.full(n, ESCAPE, np.uint8), need, 1
    for s in range(len(COUNTS) - 1, -1, -1):
        while run < COUNTS[s] <= n:
            step = min(run, int(COUNTS[s]) - run)
            top, run = np.maximum(top[: len(top) - step], top[step:]), run + step
        if run < COUNTS[s]:
            break
        choice[: len(top)][top <= WIDTHS[s]] = s
    jump = np.append(COUNTS, [1, 1])[choice].tolist()
    at, starts = 0, []
    while at < n:
        starts.append(at)
        at += jump[at]
    starts = np.array(starts)
    chosen = choice[starts]
    slots = np.arange(len(starts)) + np.concatenate([[0], np.cumsum(chosen[:-1] == ESCAPE)])
    words = np.zeros(slots[-1] + 1 + (chosen[-1] == ESCAPE), np.uint64)
    words[slots] = chosen.astype(np.uint64) << np.uint64(60)
    for s in range(len(COUNTS)):
        mine = np.flatnonzero(chosen == s)
        if len(mine):
            run = np.arange(COUNTS[s])
            shifted = ids[starts[mine][:, None] + run] << (run * WIDTHS[s]).astype(np.uint64)
            words[slots[mine]] |= np.bitwise_or.reduce(shifted, axis=1)
    escaped = chosen == ESCAPE
    words[slots[escaped] + 1] = ids[starts[escaped]]
    return words


def unpack_ids(words: np.ndarray) -> np.ndarray:
    """The ids of the code words."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    code = np.ones(len(words), bool)
    at = 0
    for e in np.flatnonzero(selector == ESCAPE).tolist():
        if e >= at:  # not itself an escaped id
            code[e + 1], at = False, e + 2
    slots = np.flatnonzero(code)
    chosen = selector[slots]
    counts = np.append(COUNTS, [1, 1])[chosen]
    first = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for s in range(len(COUNTS)):
        mine = np.flatnonzero(chosen == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s] if len(mine) else 0):
            out[first[mine] + k] = (words[slots[mine]] >> np.uint64(k * WIDTHS[s])) & mask
    escaped = chosen == ESCAPE
    out[first[escaped]] = words[slots[escaped] + 1]
    return out


def _writer(path: str, end_id: int):
    end = end_id.to_bytes(4, "little")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        file, block = TaskContext.get().partitionId(), 0
        held: list[tuple[int, np.ndarray]] = []
        size = 0

        def write() -> pa.RecordBatch:
            words = pack_ids(np.concatenate([ids for _, ids in held]))
            offsets = np.cumsum([0] + [len(ids) for _, ids in held])
            values = [file, block, held[0][0], size, [d for d, _ in held], offsets, words.astype("<u8").tobytes()]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], [c.split()[0] for c in _BLOCKS.split(", ")])

        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch[at : at + 1024]
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder(path).encode([t or "" for t in part["text"].to_pylist()])):
                    held.append((doc_id, np.frombuffer(ids + end, "<u4")))
                    size += len(held[-1][1])
                    if size >= BLOCK:
                        yield write()
                        held, size, block = [], 0, block + 1
        if held:
            yield write()

    return blocks


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for start, doc_ids, offsets, words in zip(*(batch[c].to_pylist() for c in ("start", "doc_ids", "offsets", "words"))):
            ids = unpack_ids(np.frombuffer(words, "<u8")).astype("<u4").tobytes()
            rows += [(doc_id, start + a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for doc_id, a, b in zip(doc_ids, offsets, offsets[1:])]
        columns = list(zip(*rows)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids, in ascending doc_id order, to ``folder``.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Rows without a doc_id come first. Rows that repeat a doc_id follow each other.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(_writer(tokenizer, end_id), _BLOCKS).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids before it in all files), n_tokens, ids_crc32."""
    blocks = spark.read.parquet(folder)
    # One row a file, then one a block of it: a short list however many documents there are.
    files = blocks.groupBy("file").agg(F.sum("n_ids").alias("n")).select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    within = blocks.select("file", "block", "n_ids").withColumn("inside", F.sum("n_ids").over(Window.partitionBy("file").orderBy("block")) - F.col("n_ids"))
    starts = stage(within.join(files, "file").select("file", "block", (F.col("before") + F.col("inside")).alias("start")), "block_starts")
    placed = blocks.join(starts, ["file", "block"]).select("start", "doc_ids", "offsets", "words")
    return placed.mapInArrow(_reader, "doc_id long, start long, n_tokens long, ids_crc32 long")

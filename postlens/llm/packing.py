"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents are cut into pieces of at most ``length`` tokens. Groups of pieces are
packed best-fit, longest first, each group in its own task. Nearly full sequences
are final. The emptiest of the others go on as items of their own: the leftovers
of neighbouring groups are merged and packed again, in a tree, until one group is
left. A group hands on a bounded number of sequences, so no task grows with the
corpus; what it doesn't hand on is final as it is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.encoder import encoder
from postlens.sources.sinks import stage

LENGTH = 4096
#: Pieces a group in the first round, groups merged a round, sequences a group hands on.
GROUP, FAN, HANDED = 20_000, 16, 512
#: A sequence with at least this share of its places taken is final.
FULL = 0.998
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PACKED = f"{_PIECES}, sequence_id long, offset long, filled long, part long, final boolean"


def _cutter(path: str, length: int, end_id: int):
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch[at : at + 512]
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder(path).encode([t or "" for t in part["text"].to_pylist()])):
                    ids += end
                    for k in range(0, len(ids), 4 * length):
                        piece = ids[k : k + 4 * length]
                        rows.append((doc_id, k // (4 * length), k // 4, len(piece) // 4, zlib.crc32(piece)))
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()])], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there: longest first, each into the fullest bin that takes it."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room: list[list[int]] = [[] for _ in range(length + 1)]
    some, n = 0, 0  # the bits of ``some`` tell which amounts of room exist
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = some >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            b = room[left].pop()
            if not room[left]:
                some ^= 1 << left
        else:
            left, b, n = length, n, n + 1
        bins[i], offsets[i] = b, length - left
        left -= size
        if left:
            room[left].append(b)
            some |= 1 << left
    return bins, offsets


def _packer(length: int, level: int):
    def pack(rows):
        """Packs the sequences of ``rows`` (at first, one a piece) as whole items."""
        items, of = np.unique(rows["sequence_id"].to_numpy(), return_inverse=True)
        sizes = np.zeros(len(items), np.int64)
        sizes[of] = rows["filled"].to_numpy()
        bins, offsets = best_fit(sizes, length)
        filled = np.bincount(bins, sizes).astype(np.int64)
        final = filled >= FULL * length
        final[np.argsort(filled, kind="stable")[HANDED:]] = True
        group = int(rows["part"].iloc[0])
        return rows.assign(sequence_id=(level << 58) + (group << 24) + bins[of], offset=rows["offset"].to_numpy() + offsets[of], filled=filled[bins[of]], final=final[bins[of]])

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = 1) -> DataFrame:
    """One row per piece of a document (doc_id, text), with its place in a sequence.

    Returns doc_id, piece, start (in the document's ids), length, ids_crc32,
    sequence_id and offset. Each document ends with ``end_id``; a null or empty
    text is that id alone. Only documents over ``length`` ids are cut. Repeated
    rows are packed each for itself.
    """
    cut = stage(docs.select("doc_id", "text").mapInArrow(_cutter(tokenizer, length, end_id), _PIECES), "pieces")
    groups = max(1, -(-cut.count() // GROUP))
    deal = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    open_rows = cut.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"), F.col("length").alias("filled"), deal.alias("part"), F.lit(False).alias("final"))
    level, packed = 0, []
    while True:
        rows = stage(open_rows.groupBy("part").applyInPandas(_packer(length, level), _PACKED), "packed")
        if groups == 1:
            packed.append(rows)
            break
        packed.append(rows.where("final"))
        groups, level = -(-groups // FAN), level + 1
        open_rows = rows.where("NOT final").withColumn("part", F.floor(F.col("part") / FAN).cast("long"))
    out = packed[0]
    for rows in packed[1:]:
        out = out.union(rows)
    return out.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")

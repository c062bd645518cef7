"""Sharding by extendible hashing: every shard fits a byte limit.

Rows are hashed, and a directory says how many leading bits of the hash name the
shard of a row. It starts as one bucket; each step splits only the buckets that
are too large on one more bit, so small ones keep their short prefix. Sizes come
from one histogram of fine hash cells, so the rows themselves are read once for
the sizes and once for the writing, however often buckets split.

The last bits of a row's hash come from its text, not its key, so a key that is too
large for one shard splits like any other bucket. Copies of one text under one key,
which no bit tells apart, are dealt out by their place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.columns import all_of, free_name
from postlens.sources.sinks import stage

SHARD_BYTES = 16 * 1024 * 1024
#: Bits of the fine cells that sizes are summed in. Only cells over the limit by
#: themselves are cut into cells of the next size.
CELL_BITS = (24, 44, 62)
#: The first bits of a row's hash come from its key, the rest from its text.
KEY_BITS = 40
#: Buckets are looked up by prefixes whose length is a multiple of this, the next one to theirs.
STRIDE = 4


def _hash(keys: list[str]) -> Column:
    own = F.shiftrightunsigned(F.xxhash64("text"), KEY_BITS)
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(*(F.col(f"`{k}`") for k in keys)), 64 - KEY_BITS), 64 - KEY_BITS).bitwiseOR(own)


def _prefix(hashed: Column, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit hash, as a number."""
    return F.shiftrightunsigned(hashed, 64 - bits) if bits else F.lit(0).cast("long")


def buckets_of(sizes: DataFrame, limit: int) -> DataFrame:
    """The buckets for rows of ``sizes`` (hash, n_bytes): bits, prefix, copies.

    A bucket holds the rows whose hash begins with its prefix. ``copies`` marks those that
    are over the limit though no bits are left: one row, or several that are alike.
    """
    found, known = None, 0
    for cell_bits in CELL_BITS:
        cells = stage(sizes.groupBy(_prefix(F.col("hash"), cell_bits).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes")), "cells")
        for bits in range(known, cell_bits + 1):
            sums = stage(cells.groupBy(F.shiftright("cell", cell_bits - bits).alias("prefix")).agg(F.sum("n_bytes").alias("n_bytes")), "buckets")
            over, last = F.col("n_bytes") > limit, bits == CELL_BITS[-1]
            buckets = sums.where(F.lit(last) | ~over).select(F.lit(bits).alias("bits"), "prefix", over.alias("copies"))
            found = buckets if found is None else found.unionByName(buckets)
            too_large = sums.where(over).select("prefix")
            if last or too_large.isEmpty():
                return stage(found, "directory")
            cells = cells.withColumn("prefix", F.shiftright("cell", cell_bits - bits)).join(too_large, "prefix", "left_semi").select("cell", "n_bytes")
        sizes = sizes.withColumn("prefix", _prefix(F.col("hash"), cell_bits)).join(too_large, "prefix", "left_semi").select("hash", "n_bytes")
        known = cell_bits + 1


def _placed(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """``rows`` with ``bucket``: the shard's name and whether it holds copies.

    There is one small join for each STRIDE of prefix lengths in use. A bucket fills at most
    2 ** (STRIDE - 1) slots of its table, so the directory stays as small as the number of shards.
    """
    name = F.when(F.col("bits") == 0, F.lit("all")).otherwise(F.concat(F.lit("b"), F.expr("lpad(bin(prefix), bits, '0')")))
    named = buckets.select("bits", "prefix", (F.ceil(F.col("bits") / STRIDE) * STRIDE).cast("int").alias("length"), F.struct(name.alias("shard"), "copies").alias("found"))
    rows = rows.withColumn("bucket", F.lit(None).cast(named.schema["found"].dataType))
    for length in sorted(r.length for r in named.select("length").distinct().collect()):
        spare = F.lit(length) - F.col("bits")
        first = F.expr(f"shiftleft(prefix, {length} - bits)")
        slots = F.sequence(first, first + F.expr(f"shiftleft(1L, {length} - bits)") - 1)
        table = named.where((F.col("length") == length) & (spare >= 0)).select(F.explode(slots).alias("slot"), "found")
        rows = rows.withColumn("slot", _prefix(F.col("hash"), length)).join(table, "slot", "left")
        rows = rows.withColumn("bucket", F.coalesce("bucket", "found")).drop("slot", "found")
    return rows


def write_shards(docs: DataFrame, folder: str, limit: int = SHARD_BYTES, keys: tuple[str, ...] = ("doc_id",)) -> None:
    """Write ``docs`` to ``folder``, one subfolder and file a shard of at most ``limit`` text bytes.

    A shard is named by the leading hash bits that its rows share, so a key finds
    its shard by hashing. Rows of one key part only where the key alone is over
    the limit. One row over the limit is a shard of its own. Null texts count no
    bytes; null keys are a key like others. The files also hold n_bytes and
    shard_bytes; these and ``shard`` get an underscore at their end if ``docs`` has such a
    column. Every row is in exactly one shard.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*all_of(docs)).alias("row"), _hash(list(keys)).alias("hash"), size.alias("n_bytes"))
    placed = _placed(rows, buckets_of(stage(rows.select("hash", "n_bytes"), "sizes"), limit))
    # Of copies, a shard takes as many neighbouring rows of one task as fit.
    row = F.monotonically_increasing_id()
    task, at = F.shiftright(row, 33), row.bitwiseAND(F.lit((1 << 33) - 1))
    fit = F.greatest(F.floor(F.lit(limit) / F.greatest("n_bytes", F.lit(1))), F.lit(1))
    dealt = F.concat_ws("-", "bucket.shard", task.cast("string"), F.floor(at / fit).cast("string"))
    shard, n_bytes, shard_bytes = (free_name(n, docs) for n in ("shard", "n_bytes", "shard_bytes"))
    named = placed.select("row", "n_bytes", F.when(F.col("bucket.copies"), dealt).otherwise(F.col("bucket.shard")).alias("name"))
    whole = F.sum("n_bytes").over(Window.partitionBy("name"))
    result = named.repartition("name").select("row.*", F.col("n_bytes").alias(n_bytes), whole.alias(shard_bytes), F.col("name").alias(shard))
    result.write.partitionBy(shard).parquet(folder)

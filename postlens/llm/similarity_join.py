"""Groups of documents whose shingle sets are nearly equal (Jaccard join).

Two documents link when the intersection of their sets of distinct word shingles
is at least ``percent`` hundredths of the union. The join works on classes of
equal sets, so exact copies cost one row each and no pair.

1. Classes that may link meet in tiles: a tile key is made of a few minimum
   hashes of the set. Two sets of Jaccard 0.9 share none of the ``TILES`` keys
   with a chance below 1e-11, two of Jaccard 0.8 with one below 1e-6.
2. Each class is compared with one hub of each of its tiles, then, where a tile
   still holds several groups, with another hub drawn at random for each tile. This
   links groups of near copies with a number of comparisons linear in their size.
3. Tiles whose classes are not all connected by then are compared in full, cut
   by size band and, where large, into blocks. Only classes of different groups
   are compared.

In both steps a pair goes on only if the bit counts of the two hashed bitmaps allow
enough overlap, and an exact intersection of the sorted hashes decides. So the
hashes, which take far more room than all else, are moved for likely pairs only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.components import components
from postlens.llm.text_arrays import min_hashes, mix, permutations, shingle_hashes, stretches, word_hashes
from postlens.sources.sinks import stage

WORDS, PERCENT = 3, 90
#: Tile keys a set, and minimum hashes a key.
TILES, DEPTH = 20, 3
BITS = 2048
#: Sets of one tile that are compared in one group.
BLOCK = 1024


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in stretches(texts):
        shingles, first = shingle_hashes(*word_hashes(data, offsets), width)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(shingles[a:b])


def _node(shingles: np.ndarray) -> int:
    """A number for the set itself; equal sets have equal numbers."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def _bitmap(shingles: np.ndarray) -> bytes:
    bits = np.zeros(BITS, np.uint8)
    bits[(shingles % np.uint64(BITS)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


def tile_keys(shingles: np.ndarray) -> np.ndarray:
    """The TILES keys of a set; each is made of DEPTH minimum hashes."""
    low = min_hashes(shingles, permutations(TILES * DEPTH)).astype(np.uint64).reshape(TILES, DEPTH)
    return mix(mix(mix(low[:, 0]) + low[:, 1]) + low[:, 2]) + np.arange(TILES, dtype=np.uint64)


def _sketcher(width: int, keys_of: Callable[[np.ndarray], np.ndarray]):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for s in _sets(batch["text"], width):
                rows.append((len(s), _node(s), keys_of(s).astype(np.int64)) if len(s) else (0, None, None))
            n, node, keys = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(node, pa.int64()), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "node", "tiles"])

    return sketch


def _gatherer(width: int):
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                sets = [s for s in _sets(batch["text"][at : at + 256], width) if len(s)]
                columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array([_node(s) for s in sets], pa.int64()), pa.array([_bitmap(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["n_shingles", "node", "bitmap", "shingles"])

    return gather


def _words_of(bitmaps: pa.Array) -> np.ndarray:
    """Bitmaps as rows of 64-bit words."""
    return np.frombuffer(b"".join(bitmaps.to_pylist()), np.uint64).reshape(len(bitmaps), BITS // 64)


def _may_link(n: np.ndarray, maps: np.ndarray, other_n: np.ndarray, other_maps: np.ndarray, percent: float) -> np.ndarray:
    """Whether sizes and bitmaps allow a link; a bit that only one set has stands for a shingle that only it has."""
    only = np.bitwise_count(maps & ~other_maps).sum(axis=1, dtype=np.int64)
    other_only = np.bitwise_count(other_maps & ~maps).sum(axis=1, dtype=np.int64)
    common = np.minimum(n - only, other_n - other_only)
    return 100 * common >= percent * (n + other_n - common)


def _sifter(percent: float):
    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = _may_link(batch["n_a"].to_numpy(), _words_of(batch["map_a"]), batch["n_b"].to_numpy(), _words_of(batch["map_b"]), percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return sift


def _checker(percent: float):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                short, long = (x, y) if len(x) < len(y) else (y, x)
                if 100 * len(short) < percent * len(long):
                    keep.append(False)
                    continue
                at = np.searchsorted(long, short)
                common = int((long[np.minimum(at, len(long) - 1)] == short).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return check


def _comparer(percent: float):
    def pairs(n, label, node, guest, side, maps) -> np.ndarray:
        """Pairs of one tile from different groups whose bit counts allow a link."""
        out = []
        for i in range(len(n) - 1):
            j = np.arange(i + 1, len(n))
            j = j[(label[j] != label[i]) & ~(guest[j] & guest[i]) & ((side[j] != side[i]) | (side[i] == 2))]
            j = j[100 * np.minimum(n[j], n[i]) >= percent * np.maximum(n[j], n[i])]
            if not len(j):
                continue
            j = j[_may_link(n[i], maps[i], n[j], maps[j], percent)]
            out.append(np.stack([np.minimum(node[i], node[j]), np.maximum(node[i], node[j])]))
        return np.concatenate(out, axis=1) if out else np.zeros((2, 0), np.int64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = batch["members"]
            first = tiles.offsets.to_numpy() - tiles.offsets[0].as_py()
            members = tiles.flatten()
            columns = [members.field(k).to_numpy(zero_copy_only=False) for k in ("n_shingles", "label", "node", "guest", "side")]
            columns.append(_words_of(members.field("bitmap")))
            found = [pairs(*(c[a:b] for c in columns)) for a, b in zip(first[:-1], first[1:])]
            a, b = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return compare


def _likely(pairs: DataFrame, maps: DataFrame, percent: float) -> DataFrame:
    """The pairs (a, b) whose sizes and bitmaps allow a link."""
    x, y = (maps.select(F.col("node").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("bitmap").alias(f"map_{k}")) for k in "ab")
    return pairs.join(x, "a").join(y, "b").select("a", "b", "n_a", "n_b", "map_a", "map_b").mapInArrow(_sifter(percent), "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame, percent: float) -> DataFrame:
    """The pairs (a, b) whose sets link by an exact intersection."""
    # Shingles are by far the widest column here, so only those of sets in a pair are moved.
    paired = pairs.select(F.col("a").alias("node")).union(pairs.select("b"))
    held = sets.select("node", "shingles").dropDuplicates(["node"]).join(paired, "node", "left_semi")
    x, y = held.select(F.col("node").alias("a"), F.col("shingles").alias("x")), held.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_checker(percent), "a long, b long")


def _labelled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of tiles with ``label``, the group that each belongs to by now."""
    return members.join(groups, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")


def _second_spokes(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of a random hub of each tile and its members in other groups."""
    labelled = _labelled(members.select("tile", "node"), groups)
    drawn = F.min_by(F.struct(F.col("node").alias("hub"), F.col("label").alias("hub_label")), F.xxhash64("node", "tile"))
    hubs = labelled.groupBy("tile").agg(drawn.alias("drawn"), F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high")).where("n > 2 AND low < high")
    other = labelled.join(hubs.select("tile", "drawn.*"), "tile").where("label != hub_label")
    return other.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def _open_pairs(members: DataFrame, groups: DataFrame, maps: DataFrame, percent: float) -> DataFrame:
    """Pairs still to verify: of one tile, of different groups, of like size and bitmap."""
    labelled = _labelled(members, groups)
    open_tiles = labelled.groupBy("tile").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n"), F.expr("bit_xor(xxhash64(node))").alias("who")).where("low < high")
    # The same sets often meet in several tiles; one of those is enough.
    still = open_tiles.groupBy("n", "who").agg(F.min("tile").alias("tile")).select("tile")
    band = F.floor(F.log("n_shingles") / F.lit(max(float(np.log(100 / percent)), 1e-9)) + 1e-9)
    # A partner of a larger set lies in the same size band or the next: each set is a guest there.
    banded = labelled.join(still, "tile").withColumn("place", F.explode(F.array(F.struct(band.alias("band"), F.lit(False).alias("guest")), F.struct((band + 1).alias("band"), F.lit(True).alias("guest"))))).select("*", "place.*").drop("place")
    blocks = banded.groupBy("tile", "band").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.min("guest").alias("idle"), F.min("label").alias("low"), F.max("label").alias("high")).where("NOT idle AND low < high").drop("idle", "low", "high")
    mine = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = banded.join(blocks, ["tile", "band"]).withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    side = F.when(F.col("mine") == F.col("other"), 2).when(F.col("mine") < F.col("other"), 0).otherwise(1)
    member = F.struct("n_shingles", "label", "node", "guest", side.cast("int").alias("side"), "bitmap")
    # A group holds the sets of two blocks at most, so its list is bounded.
    grouped = dealt.join(maps.select("node", "bitmap"), "node").groupBy("tile", "band", F.least("mine", "other"), F.greatest("mine", "other")).agg(F.collect_list(member).alias("members"))
    return grouped.select("members").mapInArrow(_comparer(percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: float = PERCENT, keys_of: Callable[[np.ndarray], np.ndarray] = tile_keys) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, class_id.

    ``component_id`` is the smallest doc_id reachable by links; ``class_id`` is a
    number shared by the documents with the same set. A text without words (or
    null) has no shingles, no class and no link: its component is itself. Rows
    with a null doc_id take part, and never name a component others could have
    named. Repeated rows belong to one class. ``keys_of`` gives the tile keys of a
    set of shingle hashes: only sets that share one are compared.
    """
    docs = docs.select("doc_id", "text")
    sketch = stage(docs.mapInArrow(_sketcher(words, keys_of), "doc_id long, n_shingles long, node long, tiles array<long>"), "sketches")
    classes = stage(sketch.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("tiles").alias("tiles")), "classes")
    tile = Window.partitionBy("tile")
    members = classes.select("node", "n_shingles", F.explode("tiles").alias("tile"))
    shared = stage(members.select("*", F.min("node").over(tile).alias("hub"), F.count("*").over(tile).alias("n")).where("n > 1").drop("n"), "tiles")
    spokes = shared.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    wanted = stage(shared.select("node").distinct().join(classes.select("node", "doc_id"), "node").select("doc_id").distinct(), "tile_documents")
    texts = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi")
    sets = stage(texts.mapInArrow(_gatherer(words), "n_shingles long, node long, bitmap binary, shingles binary"), "shingles")
    maps = sets.select("node", "n_shingles", "bitmap").dropDuplicates(["node"])
    pairs = stage(_likely(spokes, maps, percent), "pairs")
    links = stage(_verified(pairs, sets, percent), "links")
    groups = stage(components(links), "groups")
    second = stage(_likely(_second_spokes(shared, groups), maps, percent).join(pairs, ["a", "b"], "left_anti"), "pairs")
    links = links.union(stage(_verified(second, sets, percent), "links"))
    groups = stage(components(links), "groups")
    # Pairs that were checked above and did not link need no second look.
    still = stage(_open_pairs(shared.drop("hub"), groups, maps, percent).join(pairs.union(second), ["a", "b"], "left_anti"), "pairs")
    more = stage(_verified(still, sets, percent), "links")
    if not more.isEmpty():
        groups = stage(components(links.union(more)), "groups")
    named = classes.select("node", "doc_id").join(groups, "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_node = classes.select("node", "doc_id").join(groups.join(named, "component").select("node", "component_id"), "node", "left").select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    return sketch.join(of_node, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.col("node").alias("class_id"))


def keep_one(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near duplicates; texts without words all stay."""
    row = "__row"
    rows = stage(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), words, percent)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(row))
    return rows.join(first, row, "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))

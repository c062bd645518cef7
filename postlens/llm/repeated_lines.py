"""Dropping lines that many documents repeat, such as menus, notices and licences.

Every document is cut into lines, and each line is known by 128 hash bits of its key:
the line without white space at its ends, A-Z in lower case. Documents are counted per
hash; lines of hashes found in enough documents go, except in the last document that
holds them. What moves between tasks are hashes and positions. Texts stay whole, and are
put together again from the stretches between dropped positions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.sources.sinks import stage

BLANKS = " \t\n\x0b\f\r"
HASH = ["h1", "h2"]
#: A hash that more than one in so many lines has is joined by broadcast, not by shuffling its
#: lines to one task. There can't be more such hashes than this number.
FREQUENT = 100_000


def line_key(line: Column) -> Column:
    """What lines are compared by."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _with(value: Column, body) -> Column:
    """``body(value)``, with ``value`` worked out once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _hashed_lines(docs: DataFrame, least_length: int) -> DataFrame:
    """The place of every line with a long enough key: its hash, document, text version and position."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(_lines(F.col("text"))).alias("position", "line"))
    keyed = lines.select("doc_id", "version", "position", line_key(F.col("line")).alias("key")).where(F.length("key") >= least_length)
    return keyed.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "version", "position")


def _repeated(lines: DataFrame, least_documents: int) -> DataFrame:
    """Hashes found in enough documents, with the number of documents and the last of them."""
    once = lines.select(*HASH, "doc_id").distinct()
    counted = once.groupBy(*HASH).agg(F.count("*").alias("n_documents"), F.max("doc_id").alias("last"))
    return counted.where(F.col("n_documents") >= least_documents)


def _dropped(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """The positions to drop, in order, of each document and version that has any."""
    frequent = F.broadcast(repeated.where(F.col("n_documents") > lines.count() / FREQUENT))
    common = lines.join(frequent, HASH)
    rare = lines.join(frequent.select(*HASH), HASH, "left_anti").join(repeated, HASH)
    found = common.unionByName(rare).where(~F.col("doc_id").eqNullSafe(F.col("last")))
    return found.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("position")).alias("dropped"))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the sorted positions ``dropped``: the stretches between them, joined."""

    def stretches(edge: Column) -> Column:
        ends = F.sequence(F.lit(1), F.size(edge) - 1)
        return F.flatten(F.transform(ends, lambda k: F.slice(lines, edge[k - 1] + 2, edge[k] - edge[k - 1] - 1)))

    return _with(F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines))), stretches)


def drop_repeated_lines(docs: DataFrame, least_documents: int = 3, least_length: int = 20) -> DataFrame:
    """Each document's text without lines that at least ``least_documents`` documents hold.

    Returns doc_id, text, n_lines (before dropping) and n_dropped, one row for each row of
    ``docs``; its other columns don't matter. Lines end at line feeds only. Keys under
    ``least_length`` code points always stay. The document with the largest doc_id that
    holds a line keeps all its lines of that key. A null or empty text is one empty line and
    comes back empty. Rows that share a doc_id are one document; rows without one are a
    document that comes before all others.
    """
    docs = docs.select("doc_id", "text")
    lines = stage(_hashed_lines(docs, least_length), "line_hashes")
    dropped = _dropped(lines, stage(_repeated(lines, least_documents), "repeated_lines"))
    left, right = docs.withColumn("version", F.xxhash64("text")).alias("d"), dropped.alias("x")
    same = F.col("d.doc_id").eqNullSafe(F.col("x.doc_id")) & (F.col("d.version") == F.col("x.version"))
    text = F.coalesce(F.col("d.text"), F.lit(""))
    kept = _with(_lines(text), lambda whole: F.array_join(_without(whole, F.col("x.dropped")), "\n"))
    return left.join(right, same, "left").select(
        "d.doc_id",
        F.when(F.col("x.dropped").isNull(), text).otherwise(kept).alias("text"),
        (F.length(text) - F.length(F.translate(text, "\n", "")) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("x.dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )

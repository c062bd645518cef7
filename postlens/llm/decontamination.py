"""Benchmark decontamination: find passages of benchmark items inside documents.

An item is cut into windows of ``WINDOW`` consecutive words (an item with fewer
words is one window). A window can only occur where its rarest word occurs, so
that word is the one prefix token its set needs for exact containment. The job

1. orders the words of each window by rarity and keeps the rarest with its offset,
2. tests every document word against a bit table of those tokens, and joins the
   few that pass, with the words around them, to the windows by token,
3. drops candidates that would start before or end after the document, and
4. compares the remaining ones word by word.

Everything is DataFrame expressions. The text is read once and never shuffled;
only candidate positions and one row per document are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.columns import free_name
from postlens.sources.sinks import stage

WINDOW = 10
#: What separates words, which are made of letters, digits and everything outside ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Longs in the bit table of prefix tokens (64 bits each). It is a filter only: with
#: more tokens than it separates, more candidates reach the join and none is lost.
TABLE_LONGS = 1 << 14

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _pieces(text: Column) -> Column:
    """The words of ``text`` as written; the first and last piece may be empty."""
    return F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS)


def words(text: Column) -> Column:
    """The words of ``text`` with A-Z in lower case, in order; none for null."""
    return F.transform(F.array_remove(_pieces(text), ""), ascii_lower)


def _bit(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(TABLE_LONGS * 64))


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per window of an item: item_id, window (words), token (its rarest word), token_at."""
    split = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - window, F.lit(0))
    cut = split.select("item_id", F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, window))).alias("window")).distinct()
    seen = split.select(F.explode("words").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    placed = cut.select("item_id", "window", F.posexplode("window").alias("token_at", "token")).join(seen, "token")
    rarity = F.struct("n", -F.length("token"), "token", "token_at")
    return placed.groupBy("item_id", "window").agg(F.min_by(F.struct("token", "token_at"), rarity).alias("rarest")).select("item_id", "window", "rarest.token", "rarest.token_at")


def _bit_table(windows: DataFrame) -> Column:
    """The tokens as a constant array of longs: at most TABLE_LONGS rows reach the driver."""
    bits = windows.select(_bit(F.col("token")).alias("bit"))
    longs = bits.groupBy(F.floor(F.col("bit") / 64).alias("k")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))"))
    found = {k: v for k, v in longs.collect()}
    return F.split(F.lit(",".join(str(found.get(k, 0)) for k in range(TABLE_LONGS))), ",").cast("array<bigint>")


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: all its columns but the text, n_words, n_hit, item_ids.

    ``docs`` has a ``text`` column, ``items`` has ``item_id`` and ``text``.
    ``n_hit`` counts the words inside any occurrence of a window, and
    ``item_ids`` lists the items with an occurring window. Null or wordless
    texts have no words; without items nothing is hit. Repeated rows are each
    reported; items without an id mark words but are not listed. A new column whose name
    is taken gets an underscore at its end.
    """
    windows = stage(item_windows(items, window), "item_windows")
    table = _bit_table(windows)
    kept = [c for c in docs.columns if c != "text"]
    doc = F.struct(F.monotonically_increasing_id().alias("row"), *(F.col(f"`{c}`") for c in kept)).alias("doc")
    pieces = docs.select(doc, _pieces(F.col("text")).alias("pieces"))
    empty_ends = (F.element_at("pieces", 1) == "").cast("int") + ((F.size("pieces") > 1) & (F.element_at("pieces", -1) == "")).cast("int")
    word = pieces.select("doc", "pieces", F.posexplode("pieces").alias("at", "word")).withColumn("word", ascii_lower(F.col("word")))
    listed = F.getbit(F.element_at(table, (F.shiftright(_bit(F.col("word")), 6) + 1).cast("int")), _bit(F.col("word")) % 64) == 1
    first = F.greatest(F.col("at") - (window - 1), F.lit(0))
    # The first piece always passes, so that each document has a row.
    places = word.where((F.col("at") == 0) | listed).select(
        "doc", "at", "word", first.alias("first"), F.slice("pieces", first + 1, 2 * window - 1).alias("near"), (F.size("pieces") - empty_ends).alias("n_words"))
    start = F.col("at") - F.col("token_at")
    same = (
        (F.col("word") == F.col("token"))
        & (start >= 0)
        & (start + F.size("window") <= F.col("n_words") + 1)
        & (F.transform(F.slice("near", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.size("window")), ascii_lower) == F.col("window"))
    )
    hit = F.when(F.col("window").isNotNull(), F.struct(start.alias("start"), (start + F.size("window") - 1).alias("end")))
    per_doc = places.join(windows, same, "left").groupBy("doc.row").agg(F.first("doc").alias("doc"), F.first("n_words").alias("n_words"), F.collect_set(hit).alias("hits"), F.collect_set("item_id").alias("item_ids"))
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["end"]))))
    return per_doc.select(*(F.col(f"doc.`{c}`") for c in kept), F.col("n_words").cast("long").alias(free_name("n_words", docs)), F.size(covered).cast("long").alias(free_name("n_hit", docs)), F.col("item_ids").alias(free_name("item_ids", docs)))


def drop_contaminated(docs: DataFrame, items: DataFrame, max_share: float = 0.0, window: int = WINDOW) -> DataFrame:
    """``docs`` without those of whose words more than ``max_share`` lie in benchmark passages."""
    mark = "__row"
    keyed = stage(docs.withColumn(mark, F.monotonically_increasing_id()), "decontamination")
    bad = find_passages(keyed.select(mark, "text"), items, window).where(F.col("n_hit") > max_share * F.col("n_words")).select(mark)
    return keyed.join(bad, mark, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))

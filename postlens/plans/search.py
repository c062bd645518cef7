"""A word index of all known posts, and searches for stored subscriptions' terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import all_match_words, match_words
from postlens.operators.ranking import top_k
from postlens.plans.common import subscriptions
from postlens.plans.tables import unified_posts
from postlens.sources.sinks import new_output_dir, read_latest, write_version

#: Words are spread over this many folders by their hash, and a search reads only its own.
FOLDERS = 64
#: How soon repeats of a word stop counting, and how much long posts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def _folder(word: str) -> F.Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def write_index(posts: DataFrame, folder: str) -> None:
    """Index the words of posts (id, text): where each word occurs and how often, and the posts' lengths.

    Null texts are left out. A run with the same ``folder`` replaces the index.
    """
    words = posts.where("text IS NOT NULL").select("id", all_match_words("text").alias("words"))
    write_version(words.agg(F.count("*").alias("n_posts"), F.avg(F.size("words")).alias("mean_length")), f"{folder}/size")
    # Each post is counted by itself, so a common word never meets in one task.
    each = words.select("id", F.size("words").alias("length"), "words", F.explode(F.array_distinct("words")).alias("word"))
    times = F.size("words") - F.size(F.array_remove("words", F.col("word")))
    found = each.select("word", "id", "length", times.alias("times"), _folder("word").alias("part"))
    write_version(found, f"{folder}/words", partition_by=["part"])


def search(spark: SparkSession, folder: str, wanted: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most relevant posts for each search: search, rank, id, score.

    ``wanted`` has a row for each ``search`` and ``word``. Posts score by the words they hold
    (BM25): rare words, repeats and short posts count for more. Ties go to the lowest id.
    """
    words, size = read_latest(spark, f"{folder}/words"), read_latest(spark, f"{folder}/size").first()
    wanted = wanted.select("search", "word").distinct().withColumn("part", _folder("word"))
    found = words.join(wanted, ["part", "word"])
    holders = found.groupBy("search", "word").agg(F.count("*").alias("holders"))
    rarity = F.log1p((size.n_posts - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    held_back = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(size.mean_length)
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * held_back)
    # Added up in the order of the words, so that equal posts get equal scores.
    weights = F.array_sort(F.collect_list(F.struct("word", weight.alias("weight"))))
    score = F.round(F.aggregate(weights, F.lit(0.0), lambda total, w: total + w["weight"]), 9)
    scores = found.join(holders, ["search", "word"]).groupBy("search", "id").agg(score.alias("score"))
    return top_k(scores, ["search"], [F.desc("score"), F.asc("id")], k).select("search", F.col("rank").cast("int"), "id", "score")


def search_posts(spark: SparkSession, data_dir: str, k: int = 10, index_dir: str | None = None) -> DataFrame:
    """The ten most relevant posts of feed and archive for each subscription's terms."""
    posts, folder = unified_posts(spark, data_dir), index_dir or new_output_dir(spark, "post_index")
    write_index(posts, folder)
    words = F.flatten(F.transform(F.filter("track", lambda t: t.isNotNull()), match_words))
    found = search(spark, folder, subscriptions(spark, data_dir).select(F.col("sub_id").alias("search"), F.explode(words).alias("word")), k)
    return found.join(posts.select("id", "origin", "text"), "id").select(F.col("search").alias("sub_id"), "rank", "id", "origin", "score", "text")

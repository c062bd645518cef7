"""Jobs over the raw feed: parsing, selection, words and windowed counts.

The four classic pipelines are here: the post dump, common languages (posts
per author language per 10 s, kept above 20), common words (long words of
English posts per 30 s, kept above 10) and average words (mean words per
English post per 2 s). Around them sit the building blocks they are made of
and their threshold-free and gap-filled forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.time import HOUR_MS, bucket_start, epoch_millis, parse_created_at
from postlens.operators import parse as P
from postlens.operators import pipelines as C
from postlens.operators import words as W
from postlens.operators.fields import declared_fields
from postlens.operators.filters import DEFAULT_FOLLOW, holds_term, subscription_matches
from postlens.operators.filters import follow_authors as _follow
from postlens.operators.filters import track_terms as _track
from postlens.operators.pipelines import (
    AVERAGE_WINDOW_MS,
    LANGUAGE_THRESHOLD,
    LANGUAGE_WINDOW_MS,
    MIN_WORD_LENGTH,
    WORD_THRESHOLD,
    WORD_WINDOW_MS,
)
from postlens.operators.ranking import top_k
from postlens.operators.windows import fill_intervals, sliding_counts, windowed_counts
from postlens.plans.common import english, feed, posts, subscriptions
from postlens.sources.sinks import new_output_dir, stage, write_version


# --- reading and parsing -------------------------------------------------


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed unchanged: position, arrival time and the message text."""
    return feed(spark, data_dir).select("feed_partition", "feed_offset", "arrival_ts", "value")


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed posts (default schema) for every message that is a JSON object."""
    return P.parse_posts(feed(spark, data_dir))


def malformed_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the raw messages that cannot be parsed to a quarantine table and returns it."""
    base = out_dir or new_output_dir(spark, "malformed_messages")
    return spark.read.parquet(write_version(P.malformed_messages(feed(spark, data_dir)), base))


#: Fields beyond those of a parsed post, by their keys in the message.
WIDER_FIELDS = """
    id_str string, created_at string, lang string,
    user struct<id: bigint, screen_name: string, followers_count: bigint, verified: boolean>,
    retweeted_status struct<id_str: string>,
    entities struct<hashtags: array<struct<text: string>>, user_mentions: array<struct<id: bigint>>>
"""


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """A wider, nested field set for every accepted message."""
    rows = declared_fields(feed(spark, data_dir).select("feed_partition", "feed_offset", "value"), WIDER_FIELDS)
    return rows.select(
        "feed_partition", "feed_offset", "fields.id_str", parse_created_at(F.col("fields.created_at")).alias("created_at"),
        F.col("fields.user.id").alias("author_id"), "fields.user.screen_name", "fields.user.followers_count",
        "fields.user.verified", F.col("fields.lang").alias("post_lang"),
        F.col("fields.retweeted_status.id_str").alias("retweeted_id_str"),
        F.col("fields.entities.hashtags.text").alias("hashtags"), F.col("fields.entities.user_mentions.id").alias("mention_ids"),
    )


def author_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The author language of each accepted message ('unknown' without an author)."""
    return P.author_language(posts(spark, data_dir))


def english_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages by English-language authors that carry text."""
    return english(spark, data_dir).select("feed_partition", "feed_offset", "id", "ts", "text")


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each English post's whitespace tokens, one row per token with its place."""
    return W.split_words(english(spark, data_dir))


def words_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every English post, short and empty tokens included."""
    return W.words_per_post(english(spark, data_dir)).select("feed_partition", "feed_offset", "id", "n_words")


# --- selection -----------------------------------------------------------

_SELECTED = ["feed_partition", "feed_offset", "id", "user_id", "text"]


def follow_authors(spark: SparkSession, data_dir: str, author_ids: list[int] | None = None) -> DataFrame:
    """Accepted messages by the listed authors (default 1234 and 566788)."""
    return _follow(posts(spark, data_dir), author_ids).select(*_SELECTED)


def track_terms(spark: SparkSession, data_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Accepted messages holding a tracked term as whole words (default twitter, api)."""
    return _track(posts(spark, data_dir), terms).select(*_SELECTED)


def subscription_feed(
    spark: SparkSession, data_dir: str, author_ids: list[int] | None = None, terms: list[str] | None = None
) -> DataFrame:
    """The default subscription: followed authors or tracked terms, each post once."""
    ids = DEFAULT_FOLLOW if author_ids is None else author_ids
    by_author = P.whole_number(F.col("user_id")).isin([int(a) for a in ids])
    return posts(spark, data_dir).filter(by_author | holds_term(terms)).select(*_SELECTED)


def subscription_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored subscription against every accepted message: one row per match."""
    keep = ["feed_partition", "feed_offset", "id", "user_id"]
    m = subscription_matches(posts(spark, data_dir), subscriptions(spark, data_dir), keep)
    return m.select("sub_id", *keep)


def subscription_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched messages per subscription and event hour, split by how they matched."""
    keep = ["feed_partition", "feed_offset", "ts"]
    p = posts(spark, data_dir).filter(F.col("ts").isNotNull())
    m = subscription_matches(p, subscriptions(spark, data_dir), keep)
    return m.groupBy("sub_id", bucket_start("ts", HOUR_MS).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_matched"),
        F.count(F.when(F.col("by_author"), 1)).alias("n_by_author"),
        F.count(F.when(F.col("by_term"), 1)).alias("n_by_term"),
    )


def term_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages holding each tracked term of each subscription, per event hour."""
    keep = ["feed_partition", "feed_offset", "ts"]
    p = posts(spark, data_dir).filter(F.col("ts").isNotNull())
    m = subscription_matches(p, subscriptions(spark, data_dir).withColumn("follow", F.lit(None).cast("array<bigint>")), keep)
    return (
        m.select("sub_id", F.explode("matched_terms").alias("term"), bucket_start("ts", HOUR_MS).alias("hour_start"))
        .groupBy("sub_id", "term", "hour_start")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# --- the classic pipelines --------------------------------------------------


def language_counts(spark: SparkSession, data_dir: str, window_ms: int = LANGUAGE_WINDOW_MS) -> DataFrame:
    """Accepted messages per author language and 10 s event window, no threshold."""
    return C.language_counts(posts(spark, data_dir), window_ms)


def common_languages(
    spark: SparkSession, data_dir: str, threshold: int = LANGUAGE_THRESHOLD, window_ms: int = LANGUAGE_WINDOW_MS
) -> DataFrame:
    """Author languages with more than ``threshold`` messages in a 10 s event window."""
    return C.common_languages(posts(spark, data_dir), threshold, window_ms)


def word_counts(spark: SparkSession, data_dir: str, window_ms: int = WORD_WINDOW_MS) -> DataFrame:
    """Every token of English posts per 30 s event window, no length filter or threshold."""
    return C.word_counts(posts(spark, data_dir), window_ms)


def common_words(
    spark: SparkSession,
    data_dir: str,
    threshold: int = WORD_THRESHOLD,
    window_ms: int = WORD_WINDOW_MS,
    min_length: int = MIN_WORD_LENGTH,
) -> DataFrame:
    """Long words of English posts seen more than ``threshold`` times in a 30 s event window."""
    return C.common_words(posts(spark, data_dir), threshold, window_ms, min_length)


def average_words(spark: SparkSession, data_dir: str, window_ms: int = AVERAGE_WINDOW_MS) -> DataFrame:
    """Mean words per English post for each 2 s event window holding English posts."""
    return C.average_words(posts(spark, data_dir), window_ms)


def average_words_filled(spark: SparkSession, data_dir: str, window_ms: int = AVERAGE_WINDOW_MS) -> DataFrame:
    """Average words for every 2 s interval of the covered span, empty ones included."""
    # The totals are read twice, for the span and for the rows: keep them, so the feed is parsed once.
    per = stage(average_words(spark, data_dir, window_ms).drop("avg_words"), "average_words")
    filled = fill_intervals(per, "window_start", window_ms, {"total_words": F.lit(0).cast("bigint"), "n_posts": F.lit(0).cast("bigint")})
    return C.with_average(filled)


def message_counts(spark: SparkSession, data_dir: str, interval_ms: int = AVERAGE_WINDOW_MS) -> DataFrame:
    """Accepted messages per 2 s arrival interval, gaps included as 0."""
    return count_arrivals(posts(spark, data_dir), interval_ms)


def count_arrivals(p: DataFrame, interval_ms: int = AVERAGE_WINDOW_MS) -> DataFrame:
    """Rows per arrival interval, gaps included as 0."""
    p = p.withColumn("arrival_ms", epoch_millis("arrival_ts"))
    per = stage(windowed_counts(p, "arrival_ms", interval_ms, [], start_name="interval_start"), "message_counts")
    return fill_intervals(per, "interval_start", interval_ms, {"n": F.lit(0).cast("bigint")})


def post_lines(p: DataFrame, keep: tuple[str, ...] = ("feed_partition", "feed_offset")) -> DataFrame:
    """'<id> - <text>' per post, with null printed as 'null' and text unchanged."""
    from postlens.functions.text import format_nullable

    return p.select(
        *keep,
        F.concat(format_nullable(F.col("id")), F.lit(" - "), format_nullable(F.col("text"))).alias("line"),
    )


# --- further analyses ---------------------------------------------------


def sliding_language_counts(
    spark: SparkSession, data_dir: str, size_ms: int = 60_000, slide_ms: int = 10_000
) -> DataFrame:
    """Accepted messages per author language over 60 s windows advancing every 10 s."""
    per_slide = windowed_counts(posts(spark, data_dir), "ts", slide_ms, ["lang"])
    return sliding_counts(per_slide, "window_start", slide_ms, size_ms, ["lang"])


def language_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of accepted messages per author language in each event hour."""
    per = windowed_counts(posts(spark, data_dir), "ts", HOUR_MS, ["lang"], start_name="hour_start")
    totals = per.groupBy("hour_start").agg(F.sum("n").alias("hour_total"))
    return per.join(totals, "hour_start").select(
        "hour_start", "lang", "n", "hour_total", (F.col("n") / F.col("hour_total")).alias("share")
    )


def top_words_per_window(
    spark: SparkSession, data_dir: str, k: int = 10, window_ms: int = WORD_WINDOW_MS, min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """The ``k`` most frequent long words of English posts in each 30 s event window."""
    counts = C.word_counts(posts(spark, data_dir), window_ms, min_length)
    ranked = top_k(counts, ["window_start"], [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select("window_start", F.col("rank").cast("int"), "word", "n")


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per lower-cased hashtag and event hour; a tag counts once per post."""
    p = posts(spark, data_dir, wide=True).filter(F.col("ts").isNotNull())
    tags = p.select(
        "ts", F.explode(F.array_distinct(F.transform(P.hashtags(F.col("entities_json")), lambda t: F.lower(t)))).alias("tag")
    )
    return tags.filter(F.col("tag").isNotNull()).groupBy(bucket_start("ts", HOUR_MS).alias("hour_start"), "tag").agg(F.count(F.lit(1)).alias("n_posts"))


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that use two hashtags together, per event hour; a post delivered again counts once."""
    p = posts(spark, data_dir, wide=True).filter(F.col("ts").isNotNull() & F.col("id_str").isNotNull())
    tags = F.array_sort(F.array_distinct(F.filter(F.transform(P.hashtags(F.col("entities_json")), F.lower), lambda t: t.isNotNull())))
    # A pair joins a tag with one that sorts after it.
    pairs = F.flatten(F.transform("tags", lambda a, i: F.transform(F.slice("tags", i + 2, F.size("tags")), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    each = p.select("id_str", bucket_start("ts", HOUR_MS).alias("hour_start"), tags.alias("tags")).select("id_str", "hour_start", F.inline(pairs))
    return each.distinct().groupBy("hour_start", "tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_posts"))


def words_per_post_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many English posts have each word count."""
    e = W.words_per_post(english(spark, data_dir))
    return e.groupBy("n_words").agg(F.count(F.lit(1)).alias("n_posts"))


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages mentioning each author, and how many distinct authors mention them."""
    p = posts(spark, data_dir, wide=True)
    m = p.select(
        "user_id",
        F.explode(F.array_distinct(F.filter(P.mention_ids(F.col("entities_json")), lambda x: x.isNotNull()))).alias("author_id"),
    )
    # Two partial aggregations instead of a distinct count: the first collapses
    # (mentioned, mentioning) pairs map-side, so a much-mentioned author does
    # not pull every raw row into one task.
    pairs = m.groupBy("author_id", "user_id").agg(F.count(F.lit(1)).alias("c"))
    return pairs.groupBy("author_id").agg(
        F.sum("c").alias("n_messages"), F.count("user_id").alias("n_authors")
    )


def repost_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per event hour, the ``k`` originals reposted most often."""
    p = posts(spark, data_dir, wide=True).filter(F.col("ts").isNotNull())
    rt = p.select("ts", P.repost_fields(F.col("retweeted_json")).alias("rt")).filter(F.col("rt.id_str").isNotNull())
    per = rt.groupBy(bucket_start("ts", HOUR_MS).alias("hour_start"), F.col("rt.id_str").alias("original_id")).agg(
        F.count(F.lit(1)).alias("n_reposts"),
        F.max(P.whole_number(F.col("rt.user.id"))).alias("original_author_id"),
    )
    ranked = top_k(per, ["hour_start"], [F.col("n_reposts").desc(), F.col("original_id").asc()], k)
    return ranked.select("hour_start", F.col("rank").cast("int"), "original_id", "original_author_id", "n_reposts")


def reply_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct replies each post received in the feed."""
    p = posts(spark, data_dir, wide=True).filter(F.col("reply_to_id").isNotNull())
    per_reply = p.groupBy(F.col("reply_to_id").alias("post_id"), "id").agg(F.min("reply_to_user_id").alias("u"))
    return per_reply.groupBy("post_id").agg(
        F.min("u").alias("replied_author_id"), F.count("id").alias("n_replies")
    )


def post_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author language, post length in characters (code points) and words."""
    p = W.words_per_post(posts(spark, data_dir).filter(F.col("text").isNotNull()))
    return p.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg(F.length("text")).alias("avg_chars"),
        F.max(F.length("text")).cast("int").alias("max_chars"),
        F.avg("n_words").alias("avg_words"),
    )


def language_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of author language and the post's own language tag, with counts."""
    raw = feed(spark, data_dir)
    parsed = P.parse_messages(raw, wide=True).filter(F.col("_accepted"))
    # Only a null leaves open whether the key is there.
    has_key = F.col("_msg.lang").isNotNull() | F.array_contains(F.json_object_keys(F.col("value")), "lang")
    sel = parsed.filter(has_key).select(
        F.when(F.col("_msg.user").isNull(), F.lit("unknown")).otherwise(F.col("_msg.user.lang")).alias("author_lang"),
        F.col("_msg.lang").alias("post_lang"),
    )
    return sel.groupBy("author_lang", "post_lang").agg(F.count(F.lit(1)).alias("n"))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed volume per arrival hour: raw, malformed, posts, notices, authors."""
    parsed = P.parse_messages(feed(spark, data_dir), wide=True)
    acc = F.col("_accepted")
    hour = bucket_start(epoch_millis("arrival_ts"), HOUR_MS).alias("hour_start")
    rows = parsed.select(
        hour,
        acc.alias("acc"),
        (acc & F.col("_msg.id").isNotNull()).alias("is_post"),
        (acc & P.delete_status(F.col("_msg.delete")).isNotNull()).alias("is_delete"),
        F.when(acc, F.col("_msg.user.id")).alias("author"),
    )
    # Distinct authors per hour via a partial aggregation on (hour, author)
    # first; the hot author then costs one row per task, not one per message.
    per_author = rows.groupBy("hour_start", "author").agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count(F.when(~F.col("acc"), 1)).alias("n_malformed"),
        F.count(F.when(F.col("is_post"), 1)).alias("n_posts"),
        F.count(F.when(F.col("is_delete"), 1)).alias("n_deletes"),
    )
    return per_author.groupBy("hour_start").agg(
        F.sum("n_raw").alias("n_raw"),
        F.sum("n_malformed").alias("n_malformed"),
        F.sum("n_posts").alias("n_posts"),
        F.sum("n_deletes").alias("n_deletes"),
        F.count("author").alias("n_authors"),
    )


def average_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean words per post for every author language, per event hour."""
    p = posts(spark, data_dir).filter(F.col("text").isNotNull() & F.col("ts").isNotNull())
    agg = W.words_per_post(p).groupBy(bucket_start("ts", HOUR_MS).alias("hour_start"), "lang").agg(
        F.sum("n_words").cast("bigint").alias("total_words"), F.count(F.lit(1)).alias("n_posts")
    )
    return agg.select(
        "hour_start", "lang", "total_words", "n_posts", (F.col("total_words") / F.col("n_posts")).alias("avg_words")
    )


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted posts per author and event hour."""
    p = posts(spark, data_dir).filter(F.col("ts").isNotNull())
    a = p.select(P.whole_number(F.col("user_id")).alias("author_id"), "ts").filter(F.col("author_id").isNotNull())
    return a.groupBy("author_id", bucket_start("ts", HOUR_MS).alias("hour_start")).agg(F.count(F.lit(1)).alias("n_posts"))


def top_authors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` authors with the most accepted messages, with their share."""
    p = posts(spark, data_dir)
    a = p.select(P.whole_number(F.col("user_id")).alias("author_id")).filter(F.col("author_id").isNotNull())
    per = a.groupBy("author_id").agg(F.count(F.lit(1)).alias("n_posts"))
    total = per.agg(F.sum("n_posts").alias("total"))
    # orderBy + limit runs as a per-task top-k followed by a merge of k rows.
    leaders = per.orderBy(F.col("n_posts").desc(), F.col("author_id").asc()).limit(k)
    ranked = top_k(leaders.withColumn("_g", F.lit(0)), ["_g"], [F.col("n_posts").desc(), F.col("author_id").asc()], k)
    # The total is a global aggregate: exactly one row, so broadcasting it is safe.
    return ranked.join(F.broadcast(total.withColumn("_g", F.lit(0))), "_g").select(
        F.col("rank").cast("int"), "author_id", "n_posts", (F.col("n_posts") / F.col("total")).alias("share")
    )


def late_posts_summary(spark: SparkSession, data_dir: str, delay_ms: int = 2000) -> DataFrame:
    """Per arrival hour, how many messages arrived late relative to event time."""
    p = posts(spark, data_dir).filter(F.col("ts").isNotNull())
    arr = epoch_millis("arrival_ts")
    rows = p.select(bucket_start(arr, HOUR_MS).alias("hour_start"), (arr - F.col("ts")).alias("lag_ms"))
    agg = rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("lag_ms") > delay_ms, 1)).alias("n_late"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    return agg.withColumn("late_share", F.col("n_late") / F.col("n_messages"))


def feed_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed partition: offset range, rows, distinct offsets, gaps and last arrival."""
    f = feed(spark, data_dir)
    per_offset = f.groupBy("feed_partition", "feed_offset").agg(
        F.count(F.lit(1)).alias("c"), F.max("arrival_ts").alias("last")
    )
    agg = per_offset.groupBy("feed_partition").agg(
        F.min("feed_offset").alias("min_offset"),
        F.max("feed_offset").alias("max_offset"),
        F.sum("c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_offsets"),
        F.max("last").alias("last_arrival"),
    )
    return agg.select(
        "feed_partition",
        "min_offset",
        "max_offset",
        "n_rows",
        "n_offsets",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_offsets")).alias("n_missing"),
        "last_arrival",
    )

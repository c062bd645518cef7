"""Jobs that land or maintain tables: typed posts, quarantine, authors, unified posts.

Tables live in folders of versions (see ``postlens.sources.sinks``): a run
writes a new version, complete or (landed posts) with the new rows only.
Nothing is deleted in place, so a failed or repeated run never loses rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.parse import MALFORMED_COLUMNS, parsed_rows
from postlens.operators.positions import merged_ranges, outside, position_ranges
from postlens.plans.analysis import dedup_redeliveries
from postlens.plans.archive import latest_posts
from postlens.plans.common import archive, feed, posts
from postlens.sources.sinks import complete_versions, new_output_dir, read_latest, read_parts, stage, write_version

LANDED_COLUMNS = ["feed_partition", "feed_offset", "arrival_ts", "id", "user_id", "lang", "text", "ts"]
POSITION = ["feed_partition", "feed_offset"]


def landed_ranges(spark: SparkSession, base: str) -> DataFrame | None:
    """The feed positions that the parts of a landed table hold, as ranges; None without parts.

    They are kept beside the table with the number of the last part that they cover, so a
    run reads the positions of later parts only, however large the table has grown.
    """
    noted, parts = read_latest(spark, f"{base}_ranges"), complete_versions(spark, base)
    if not parts:
        return None
    last = noted.first() if noted is not None else None
    later = [p for p in parts if last is None or int(p.rpartition("-")[2]) > last.part]
    if later:
        ranges = position_ranges(spark.read.parquet(*later).select(*POSITION))
        ranges = ranges if last is None else merged_ranges(noted.drop("part").unionByName(ranges))
        write_version(ranges.withColumn("part", F.lit(int(later[-1].rpartition("-")[2]))), f"{base}_ranges")
    return read_latest(spark, f"{base}_ranges").drop("part")


def land_feed(raw: DataFrame, posts_base: str, quarantine_base: str) -> None:
    """Land raw messages into a typed posts table and a quarantine, once per position.

    Each run adds a part with the positions that neither table holds yet, so a
    rerun over the same feed adds nothing and one over a longer feed its new
    rows only, in whatever order they come. ``read_parts`` reads a table. A run
    that stops between its two parts is completed by the next.
    """
    spark = raw.sparkSession
    # Copies of a position are equal rows. Finding them after the parse shuffles
    # typed columns in place of the JSON text.
    rows = parsed_rows(raw).dropDuplicates(POSITION)
    landed = [r for r in (landed_ranges(spark, base) for base in (posts_base, quarantine_base)) if r is not None]
    for ranges in landed:
        rows = outside(rows, ranges)
    new = stage(rows, "landing")
    if len(landed) < 2 or not new.isEmpty():
        write_version(new.filter("accepted").select(*LANDED_COLUMNS), posts_base)
        write_version(new.filter("NOT accepted").select(*MALFORMED_COLUMNS), quarantine_base)


def land_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the feed as typed posts plus a quarantine; returns the landed posts."""
    base = out_dir or new_output_dir(spark, "land_posts")
    land_feed(feed(spark, data_dir), f"{base}/posts", f"{base}/quarantine")
    return read_parts(spark, f"{base}/posts")


def author_profiles(p: DataFrame) -> DataFrame:
    """Per author id: the profile on the latest post, its time and the post count."""
    order = F.struct("ts", "arrival_ts", "feed_partition", "feed_offset")
    prof = F.struct("screen_name", "name", "followers_count", "lang")
    rows = p.filter(F.col("author_id").isNotNull() & F.col("ts").isNotNull() & F.col("has_user"))
    agg = rows.groupBy("author_id").agg(
        F.max_by(prof, order).alias("_p"), F.max(order).alias("_o"), F.count(F.lit(1)).alias("n_posts")
    )
    return agg.select(
        "author_id", "_p.screen_name", "_p.name", "_p.followers_count", "_p.lang",
        F.col("_o.ts").alias("last_ts"), "n_posts", F.col("_o").alias("_order"),
    )


def merge_author_profiles(current: DataFrame | None, update: DataFrame) -> DataFrame:
    """Upsert: one row per author, the later profile wins and post counts add up."""
    if current is None:
        return update
    both = current.unionByName(update)
    prof = F.struct("screen_name", "name", "followers_count", "lang", "last_ts")
    agg = both.groupBy("author_id").agg(
        F.max_by(prof, F.col("_order")).alias("_p"), F.max("_order").alias("_order"), F.sum("n_posts").alias("n_posts")
    )
    return agg.select("author_id", "_p.*", "n_posts", "_order")


def author_profile_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the feed's author profiles into an author table keyed by author id.

    The table also remembers the feed positions that it has merged, as ranges, so a run adds
    only posts that are new to it, wherever in the feed they stand. Returns the newest table
    version.
    """
    base = table_dir or new_output_dir(spark, "author_profiles")
    current = read_latest(spark, base)
    known = done = None
    p, new = posts(spark, data_dir, wide=True), position_ranges(feed(spark, data_dir))
    if current is not None:
        known = current.where("author_id IS NOT NULL").drop("_merged")
        done = current.where("author_id IS NULL").select("_merged.*")
        p, new = outside(p, done), merged_ranges(done.unionByName(new))
    # Ranges are rows of the table without an author, so both change in one step.
    merged = merge_author_profiles(known, author_profiles(p))
    ranges = new.select(F.struct("feed_partition", "first", "last").alias("_merged"))
    folder = write_version(merged.unionByName(ranges, allowMissingColumns=True), base)
    return spark.read.parquet(folder).where("author_id IS NOT NULL").select(
        "author_id", "screen_name", "name", "followers_count", "lang", "last_ts", "n_posts"
    )


def unified_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes a table of all known posts, archive and feed, one row per id; the feed row wins."""
    cols = ["id", "user_id", "lang", "text", "ts"]
    arch = latest_posts(archive(spark, data_dir)).select(
        *cols, F.lit("archive").alias("origin"), F.lit(0).alias("_prio")
    )
    fd = dedup_redeliveries(spark, data_dir).select(*cols, F.lit("feed").alias("origin"), F.lit(1).alias("_prio"))
    both = arch.unionByName(fd)
    best = both.groupBy("id").agg(F.max_by(F.struct("origin", *cols[1:]), F.col("_prio")).alias("_r"))
    rows = best.select("id", "_r.origin", "_r.user_id", "_r.lang", "_r.text", "_r.ts")
    return spark.read.parquet(write_version(rows, out_dir or new_output_dir(spark, "unified_posts")))

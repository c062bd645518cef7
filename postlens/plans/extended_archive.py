"""Rolling the live feed into the post archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.json import text_before_parsing
from postlens.operators.fields import fields_or_refusal
from postlens.operators.parse import MALFORMED_COLUMNS, whole_number
from postlens.plans.common import archive, feed
from postlens.sources.feed import ARCHIVE_SCHEMA
from postlens.sources.sinks import new_output_dir, read_latest, stage, write_version

COLUMNS = ARCHIVE_SCHEMA.names
#: Of several copies of a post the greatest stays: landed last, from the feed, first in it.
RANK = "_rank"
#: What is read from a message: the archive's columns, its text and notices in any type.
_OTHERS = [f for f in ARCHIVE_SCHEMA if f.name not in ("id", "text", "landed_at")]
MESSAGE = T.StructType([*_OTHERS, T.StructField("text", T.VariantType()), T.StructField("delete", T.VariantType())])


def _rank(landed_at: Column, from_feed: int, partition: Column, offset: Column) -> Column:
    return F.struct(landed_at.alias("landed_at"), F.lit(from_feed).alias("from_feed"), (-partition).cast("int").alias("partition"), (-offset).cast("long").alias("offset"))


def _messages(raw: DataFrame) -> DataFrame:
    """Every message after one parse: a post in the archive's shape, a notice's post, or a refusal."""
    rows = fields_or_refusal(raw.select(*MALFORMED_COLUMNS), MESSAGE)
    # A text of another type is kept as it was written.
    text = F.coalesce(F.try_variant_get("fields.text", "$", "string"), F.to_json("fields.text"))
    text = F.when(F.schema_of_variant("fields.text") != "VOID", text_before_parsing(text, F.col("value")))
    named = [F.try_variant_get("fields.delete", f"$.status.{key}", kind).cast("string") for key, kind in (("id_str", "string"), ("id", "decimal(38,0)"))]
    made = {"id": whole_number(F.col("fields.id_str")), "text": text, "landed_at": F.col("arrival_ts")}
    post = F.struct(*(made.get(c, F.col(f"fields.{c}")).alias(c) for c in COLUMNS))
    rank = _rank(F.col("arrival_ts"), 1, F.col("feed_partition"), F.col("feed_offset"))
    refused = F.when(~F.col("accepted"), F.struct(*MALFORMED_COLUMNS))
    return rows.select("accepted", post.alias("post"), F.coalesce(*named).alias("deleted"), rank.alias(RANK), refused.alias("refused"))


def extend_archive(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge archive and feed into a table of current posts in the archive's shape, without deleted ones.

    One row for each post id: the copy that landed last. Posts that a delete notice names are
    left out, whichever came first; the notices are kept, so with the same ``table_dir`` a
    later run over more of the feed drops posts that arrive after their notice. Pieces of the
    feed may come in any order. Malformed messages are written beside the table.
    """
    base = table_dir or new_output_dir(spark, "extended_archive")
    rows = stage(_messages(feed(spark, data_dir)), "messages")
    write_version(rows.where("NOT accepted").select("refused.*"), f"{base}/quarantine")
    notices = rows.where("accepted AND deleted IS NOT NULL").select("deleted")
    known = read_latest(spark, f"{base}/notices")
    notices = notices if known is None else notices.unionByName(known)
    notices = spark.read.parquet(write_version(notices.distinct(), f"{base}/notices"))

    old = archive(spark, data_dir).select(*COLUMNS, _rank(F.col("landed_at"), 0, F.lit(0), F.lit(0)).alias(RANK))
    candidates = old.unionByName(rows.where("accepted AND post.id IS NOT NULL").select("post.*", RANK))
    current = read_latest(spark, f"{base}/posts")
    candidates = candidates if current is None else candidates.unionByName(current)
    # Deleted posts go before the merge, so that they are not shuffled with their texts.
    left = candidates.join(notices, F.col("id").cast("string") == F.col("deleted"), "left_anti")
    newest = left.groupBy("id").agg(F.max_by(F.struct(*COLUMNS), RANK).alias("post"), F.max(RANK).alias(RANK))
    return spark.read.parquet(write_version(newest.select("post.*", RANK), f"{base}/posts")).drop(RANK)

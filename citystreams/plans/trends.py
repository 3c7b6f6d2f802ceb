"""Words that posts suddenly use more often than before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citystreams import schemas
from citystreams.functions import posts
from citystreams.plans.feeds import FeedTables

TOP_WORDS = 20
LINK = r"https?://[^\p{IsWhite_Space}]*"
# A letter, then letters and combining marks.
WORD = r"\p{L}[\p{L}\p{M}]*"
HOUR_US = 3_600_000_000


def written_posts(messages: DataFrame) -> DataFrame:
    """Each post with a text once, as it first arrived: ``hour`` and ``words``,
    its distinct lower-cased words."""
    first = posts.post_records(messages).where((F.col("id_str") != "-1") & (F.col("text") != posts.UNKNOWN)).groupBy("id_str").agg(
        F.min_by(F.struct("text", "arrival_ts"), F.struct("arrival_ts", "kafka_partition", "kafka_offset")).alias("p"))
    plain = F.regexp_replace(F.lower("p.text"), LINK, " ")
    return first.select(F.floor(F.unix_micros("p.arrival_ts") / HOUR_US).alias("hour"),
                        F.array_distinct(F.regexp_extract_all(plain, F.lit(WORD), F.lit(0))).alias("words"))


def trending_words(written: DataFrame, top: int = TOP_WORDS) -> DataFrame:
    """Per hour, the words whose share of posts rose most surprisingly over all
    earlier hours, by the log-likelihood ratio of the two shares.

    Posts are counted per hour and word first; what follows has one row for each
    of those."""
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    # One row per hour.
    hours = written.groupBy("hour").agg(F.count(F.lit(1)).alias("all_posts")).withColumn(
        "all_earlier", F.sum("all_posts").over(before))
    earlier = Window.partitionBy("word").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    counts = (written.select("hour", F.explode("words").alias("word")).groupBy("hour", "word").agg(F.count(F.lit(1)).alias("a"))
              .withColumn("b", F.coalesce(F.sum("a").over(earlier), F.lit(0))).join(hours.where("all_earlier > 0"), "hour"))
    share = (F.col("a") + F.col("b")) / (F.col("all_posts") + F.col("all_earlier"))
    part = lambda n, of: F.when(F.col(n) == 0, 0.0).otherwise(F.col(n) * F.log(F.col(n) / (F.col(of) * share)))
    scored = counts.where("a * all_earlier > b * all_posts").withColumn("score", 2 * (part("a", "all_posts") + part("b", "all_earlier")))
    place = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", place).where(F.col("rank") <= top).select(
        F.timestamp_micros(F.col("hour") * HOUR_US).alias("hour"), "rank", "word", F.col("a").alias("posts"),
        F.col("b").alias("earlier_posts"), "score")


def post_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty words of each hour that rose most over the hours before."""
    return trending_words(written_posts(FeedTables(spark, data_dir).messages(schemas.POST_TOPIC)))

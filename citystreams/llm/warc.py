"""Web archives (WARC 1.1) written and read as Spark tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citystreams.llm.grouping import with_group_summary
from citystreams.llm.storage import stored

MAGIC = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
#: Index entries that are broadcast at most; a larger index joins by shuffle.
BROADCAST_ENTRIES = 500_000


def base32(hex_digits: Column) -> Column:
    """Base32 of 40 hex digits: each 5 of them are 4 characters."""
    parts = (F.lpad(F.conv(F.substring(hex_digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _payload_digest(payload: Column) -> Column:
    return base32(F.sha1(payload))


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record for each page (page_id, url, html) to a new folder.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest page_id is a response and the others revisit it without
    repeating the payload. A null html is an empty payload; rows with a null id
    are responses; a null url leaves its header out."""
    body = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    sizes = stored(pages.select("page_id", F.length(body).alias("bytes"), _payload_digest(body).alias("digest")).where(
        (F.col("bytes") >= least_bytes) & F.col("page_id").isNotNull()), "payloads")
    revisits = stored(with_group_summary(sizes, ["digest", "bytes"], "page_id").where("page_id <> group_pick").select(
        "page_id", "digest", F.col("group_pick").alias("refers_to")).distinct(), "revisits")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), _payload_digest(body).alias("digest")).join(
        revisits, ["page_id", "digest"], "left")
    again = F.col("refers_to").isNotNull()
    size = F.octet_length("html").cast("string")
    header = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "%0A")), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(again, F.concat(
            header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
            header("Payload-Length", size))).otherwise(""),
        header("Content-Type", F.lit("text/html; charset=utf-8")),
        header("Content-Length", F.when(again, "0").otherwise(size)), F.lit(GAP),
        F.when(again, "").otherwise(F.col("html")))
    rows.select(record.alias("value")).write.option("lineSep", GAP).text(path)


def _reachable(candidates: DataFrame) -> DataFrame:
    """Keep the candidates that a chain of records from the file's start meets.

    ``candidates`` has file, at and next. Stretches in which each record ends
    where the next begins are one node; pointers between these are doubled
    until no more are reached, in logarithmically many rounds."""
    in_file = Window.partitionBy("file").orderBy("at")
    follows = F.coalesce(F.lag("next").over(in_file) == F.col("at"), F.lit(False))
    skips = F.coalesce(F.lead("at").over(in_file) != F.col("next"), F.lit(True))
    marked = stored(candidates.withColumn("follows", follows).withColumn("skips", skips), "records")
    targets = marked.where("skips").select("file", F.col("next").alias("at")).distinct().withColumn("target", F.lit(True))
    starts = ~F.col("follows") | F.col("target").isNotNull()
    runs = stored(marked.join(targets, ["file", "at"], "left").withColumn(
        "run", F.last(F.when(starts, F.col("at")), ignorenulls=True).over(in_file)), "records")
    jumps = stored(runs.groupBy("file", "run").agg(F.max_by("next", "at").alias("exit")), "jumps")
    reached = stored(jumps.where("run = 0").select("file", "run"), "reached")
    count = reached.count()
    while True:
        further = reached.join(jumps, ["file", "run"]).select("file", F.col("exit").alias("run")).join(
            runs.select("file", "run").distinct(), ["file", "run"], "left_semi")
        reached = stored(reached.union(further).distinct(), "reached")
        before, count = count, reached.count()
        if count == before:
            return runs.join(reached, ["file", "run"], "left_semi").select("file", "at", "next")
        jumps = stored(jumps.join(jumps.select("file", F.col("run").alias("exit"), F.col("exit").alias("beyond")), ["file", "exit"]).select(
            "file", "run", F.col("beyond").alias("exit")), "jumps")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in a folder: head (text) and payload (binary).

    Files are read in splits, cut wherever the record magic occurs, be it inside
    a payload. Each cut is a candidate record whose header names where the next
    one begins. Only candidates on the chain from the start of the file are
    records; the pieces in between belong to the payload before them.

    The pieces are numbered in a written table. Spark cuts files by the cores
    that it has at the time, so a second reading could number them differently."""
    pieces = stored(spark.read.option("lineSep", MAGIC).text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("piece"), "value"), "pieces", "zstd")
    head = F.substring_index("value", GAP, 1)
    size = F.expr(r"try_cast(regexp_extract(head, '(?i)(?:^|\r\n)Content-Length: *([0-9]+)', 1) as bigint)")
    before = Window.partitionBy("file").orderBy("block", "piece")
    index = stored(pieces.select("file", "block", "piece", F.octet_length("value").cast("long").alias("bytes"), head.alias("head"))
                   .withColumn("length", size).withColumn("head_bytes", F.octet_length("head")).drop("head"), "pieces")
    end = F.sum(F.col("bytes") + len(MAGIC)).over(before)
    index = stored(index.withColumn("at", end - F.col("bytes") - 2 * len(MAGIC)).withColumn(
        "next", F.col("at") + len(MAGIC) + F.col("head_bytes") + F.col("length") + 2 * len(GAP)), "pieces")
    records = _reachable(index.where("at >= 0 and length is not null").select("file", "at", "next"))
    in_file = Window.partitionBy("file").orderBy("at")
    owned = index.where("at >= 0").join(records.select("file", "at", F.lit(True).alias("real")), ["file", "at"], "left").withColumn(
        "record", F.last(F.when(F.col("real"), F.col("at")), ignorenulls=True).over(in_file)).where("record is not null")
    parts = F.count(F.lit(1)).over(Window.partitionBy("file", "record"))
    owned = stored(owned.select("file", "piece", "at", "record", parts.alias("parts")), "pieces")
    entries = F.broadcast(owned) if owned.count() <= BROADCAST_ENTRIES else owned
    text = pieces.select("file", "piece", F.col("value").cast("binary").alias("value")).join(entries, ["file", "piece"])
    whole = text.where("parts = 1").select("value")
    joined = text.where("parts > 1").groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("at", "value"))).alias("pieces")).select(F.aggregate(
            F.slice("pieces", 2, F.size("pieces") - 1), F.col("pieces")[0]["value"],
            lambda so_far, piece: F.concat(so_far, F.lit(MAGIC).cast("binary"), piece["value"])).alias("value"))
    records = whole.union(joined).withColumn("head", F.substring_index(F.col("value").cast("string"), GAP, 1))
    length = F.regexp_extract("head", r"(?i)(?:^|\r\n)Content-Length: *([0-9]+)", 1).cast("int")
    return records.select("head", F.substring("value", F.octet_length("head") + len(GAP) + 1, length).alias("payload"))


def page_records(records: DataFrame, id_type: str = "bigint") -> DataFrame:
    """The pages behind archive records: page_id, payload_bytes, payload_digest
    (of the full payload, also for revisits), record_type and refers_to."""
    field = lambda name, value: F.regexp_extract("head", rf"(?:^|\r\n){name}: *{value}", 1)
    page = lambda name: F.nullif(field(name, "<urn:page:([^>]*)>"), F.lit("")).cast(id_type)
    again = F.col("record_type") == "revisit"
    return records.withColumn("record_type", field("WARC-Type", "([a-z]+)")).select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(again, F.nullif(field("Payload-Length", "([0-9]+)"), F.lit("")).cast("long")).otherwise(F.length("payload")).cast("long").alias("payload_bytes"),
        F.when(again, field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)")).otherwise(_payload_digest(F.col("payload"))).alias("payload_digest"),
        "record_type", page("WARC-Refers-To").alias("refers_to"))

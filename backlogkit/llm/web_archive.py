"""Write web pages to WARC archives and read them back.

Records are written through Spark's text writer, one archive per task, so they
land on any file system Spark knows. Reading cuts archives at every record
magic. A payload can hold that magic too, so a cut is only a candidate: each
states, by its content length, where its successor begins. Runs of candidates
that follow one another are taken together, and pointer jumping from the start
of the file over those runs keeps the reachable ones. Only then do the others
count as what they are, pieces of a payload.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from backlogkit.session import new_run_dir

MAGIC = "WARC/1.0\r\n"
BLANK = "\r\n\r\n"
CUT = BLANK + MAGIC
#: Payloads of at least so many bytes are stored once; equal ones refer to that record.
REVISIT_BYTES = 1000
#: What a revisit record says of itself: its payload has the digest of the one it refers to.
SAME_DIGEST = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES,
                   written_at: dt.datetime | None = None) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to new compressed archives in ``folder``.

    Of equal payloads of at least ``revisit_bytes`` the one with the largest ``page_id`` is stored, the others
    are revisit records without a payload. Null payloads are empty. All records carry the time ``written_at``, by
    default now.
    """
    date = (written_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    stored = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    large = stored.where(F.octet_length("payload") >= revisit_bytes).select("page_id", F.sha1("payload").alias("digest"))
    kept = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    revisits = large.join(kept.select("digest", "refers_to"), "digest").where("page_id < refers_to") \
        .select(F.col("page_id").alias("copy_id"), "refers_to", F.col("digest").alias("copy_digest")).distinct()
    joined = stored.withColumn("digest", F.sha1("payload")).join(
        revisits, (F.col("page_id") == F.col("copy_id")) & (F.col("digest") == F.col("copy_digest")), "left")
    again = F.col("refers_to").isNotNull()
    block = F.when(again, F.lit("")).otherwise(F.col("payload"))
    header = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(again, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), _record_id(F.col("page_id")),
        F.lit(f"\r\nWARC-Date: {date}"),
        F.when(again, F.concat(F.lit(f"\r\nWARC-Profile: {SAME_DIGEST}\r\nWARC-Refers-To: "), _record_id(F.col("refers_to"))))
        .otherwise(F.lit("")),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(BLANK))
    joined.select(F.concat(header, block).alias("value")) \
        .write.option("lineSep", BLANK).option("compression", "gzip").text(folder)


def _header(name: str, pattern: str) -> Column:
    return F.nullif(F.regexp_extract("header", rf"(?i)(?:^|\n){name}: *{pattern}", 1), F.lit(""))


def _cuts(spark: SparkSession, folder: str) -> DataFrame:
    """The text after every record magic, with its file and its place in the order of reading."""
    lines = spark.read.option("lineSep", CUT).text(folder)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("at"), "value")


def candidates(spark: SparkSession, folder: str) -> DataFrame:
    """One narrow row per cut: where it starts, where it says its successor does, and what it holds if complete."""
    first = F.col("value").startswith(MAGIC) & (F.col("block") == 0)
    body = F.when(first, F.substring("value", len(MAGIC) + 1, 2 ** 31 - 1)).otherwise(F.col("value"))
    parsed = (_cuts(spark, folder).withColumn("size", F.octet_length("value").cast("long"))
              .withColumn("body", body).withColumn("header", F.substring_index("body", BLANK, 1))
              .withColumn("content", F.col("body").cast("binary").substr(F.octet_length("header") + len(BLANK) + 1,
                                                                        F.lit(2 ** 31 - 1))))
    length = _header("Content-Length", r"(\d{1,18})").cast("long")
    payload = F.col("content").substr(F.lit(1), F.col("length").cast("int"))
    rows = parsed.withColumn("length", length).select(
        "file", "block", "at", "size", "length", F.octet_length("header").cast("long").alias("header_size"),
        _header("WARC-Type", r"(\w+)").alias("record_type"), _header("WARC-Record-ID", "<([^>\r\n]*)>").alias("record_id"),
        _header("WARC-Refers-To", "<([^>\r\n]*)>").alias("refers_to"), _header("WARC-Target-URI", "([^\r\n]*)").alias("url"),
        F.when(F.octet_length("content") >= F.col("length"), F.sha1(payload)).alias("digest"))
    order = Window.partitionBy("file").orderBy("block", "at")
    before = F.coalesce(F.sum(F.col("size") + len(CUT)).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (rows.withColumns({"number": F.row_number().over(order), "start": before})
            .withColumn("start", F.when(F.col("number") == 1, F.lit(0)).otherwise(F.col("start") - len(MAGIC)))
            .withColumn("successor", F.col("start") + len(MAGIC) + F.col("header_size") + len(BLANK) + F.col("length")
                        + len(BLANK)))


def reachable(rows: DataFrame) -> DataFrame:
    """Keep the candidates that a chain of successors from the start of their file reaches.

    ``rows`` has file, number (from 1, in order), start and successor. A run of candidates, each the successor
    of the one before, is one node; pointers between runs double in each pass, so passes grow with the
    logarithm of the runs in a file.
    """
    order = Window.partitionBy("file").orderBy("number")
    follows = F.coalesce(F.lag("successor").over(order) == F.col("start"), F.lit(False))
    runs = rows.withColumn("begins", (~follows).cast("int"))
    runs = runs.withColumn("run", F.sum("begins").over(order)).drop("begins").checkpoint()
    exits = runs.groupBy("file", "run").agg(F.max_by("successor", "number").alias("start"))
    pointers = exits.join(runs.select("file", "start", F.col("run").alias("to"), F.col("number").alias("entry")),
                          ["file", "start"]).where("to > run").select("file", "run", "to", "entry").checkpoint()
    reached = runs.where("number = 1").select("file", "run", F.col("number").alias("entry"))
    while not pointers.isEmpty():
        ahead = reached.select("file", "run").join(pointers, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
        reached = reached.union(ahead).distinct().checkpoint()
        onward = pointers.select("file", F.col("run").alias("to"), F.col("to").alias("next"), F.col("entry").alias("next_entry"))
        pointers = pointers.join(onward, ["file", "to"]).select("file", "run", F.col("next").alias("to"),
                                                                F.col("next_entry").alias("entry")).checkpoint()
    return runs.join(reached, ["file", "run"]).where("number >= entry").drop("run", "entry")


def _contents(spark: SparkSession, folder: str, rows: DataFrame, records: DataFrame, wanted: Column) -> DataFrame:
    """The header and payload of the ``wanted`` records: the archives are read again, and cut payloads put together."""
    order = Window.partitionBy("file").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    marks = rows.select("file", "at", "number").join(
        records.select("file", "number", F.struct("number", "length", wanted.alias("wanted")).alias("record")), ["file", "number"], "left")
    pieces = marks.select("file", "at", F.last("record", True).over(order).alias("owner")).where("owner.wanted")
    texts = _cuts(spark, folder).join(pieces, ["file", "at"])
    whole = texts.groupBy("file", "owner").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
    joined = F.array_join(F.transform("parts", lambda p: p["value"]), CUT)
    text = F.when(joined.startswith(MAGIC) & (F.col("owner.number") == 1), F.substring(joined, len(MAGIC) + 1, 2 ** 31 - 1)) \
        .otherwise(joined)
    header = F.substring_index(text, BLANK, 1)
    payload = text.cast("binary").substr(F.octet_length(header) + len(BLANK) + 1, F.col("owner.length").cast("int"))
    return whole.select("file", F.col("owner.number").alias("number"), header.alias("header"), payload.alias("payload"))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``, whoever wrote them.

    Columns: record_id, record_type, url, refers_to (a record id), payload_bytes and payload_digest (SHA-1), and with
    ``payloads`` also headers, an array of (name, value) in written order, and payload in bytes. A revisit has the
    payload of the record it refers to; if that isn't here, its size, digest and payload are null. What lies after a
    broken record can't be reached and is left out. An empty folder gives no rows.
    """
    rows = candidates(spark, folder).checkpoint()
    records = reachable(rows).checkpoint()
    place = ["file", "number"]
    if payloads:
        lines = F.split("header", "\r\n")
        headers = F.transform(lines, lambda line: F.struct(
            F.substring_index(line, ":", 1).alias("name"), F.ltrim(F.regexp_replace(line, "^[^:]*:", "")).alias("value")))
        contents = _contents(spark, folder, rows, records, F.lit(True)).withColumn("headers", headers).drop("header")
        records = records.join(contents, place).withColumn("digest", F.sha1("payload"))
    elif not records.where(F.col("digest").isNull()).isEmpty():
        cut = _contents(spark, folder, rows, records, F.col("digest").isNull())
        records = records.join(cut.select(*place, F.sha1("payload").alias("whole")), place, "left") \
            .withColumn("digest", F.coalesce("digest", "whole"))
    own = ["record_id", "record_type", "url", "refers_to", *["headers"] * payloads]
    content = {"length": "payload_bytes", "digest": "payload_digest"} | ({"payload": "payload"} if payloads else {})
    sources = records.where("refers_to is null and record_id is not null").groupBy(F.col("record_id").alias("source_id")) \
        .agg(F.max(F.struct(*content)).alias("source"))
    again = records.where("refers_to is not null").select(*own) \
        .join(sources, F.col("refers_to") == F.col("source_id"), "left")
    return records.where("refers_to is null").select(*own, *[F.col(c).alias(name) for c, name in content.items()]) \
        .union(again.select(*own, *[F.col(f"source.{c}").alias(name) for c, name in content.items()]))


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each page's record holds."""
    folder = new_run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder)

    def page(record: str) -> Column:
        return F.nullif(F.regexp_extract(record, r"^urn:page:(-?\d+)$", 1), F.lit("")).cast("long")

    return read_archives(spark, folder, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))

"""Set faulty feed lines apart, with what is wrong with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlogkit.functions import NULL_TOKENS, blank_to_null, classify_status, trim_ws, with_parsed_times
from backlogkit.functions.status import CANCELLED, CLOSED, ON_HOLD, OPEN, OTHER
from backlogkit.operators.clean import TIME_COLUMNS

#: The statuses that the feeds' codes stand for.
STATUS_OF_CODE = {1: OPEN, 2: ON_HOLD, 3: CLOSED, 4: CANCELLED, 5: OTHER}

#: Places that the hashes of repeated lines are dealt to. A table of all places takes some 60 MB of memory at most.
HASH_PLACES = 1 << 20


def is_written(text: Column) -> Column:
    """Whether a time was given at all: text that is neither blank nor one of the tokens for no value."""
    written = blank_to_null(text)
    return written.isNotNull() & ~written.isin(*NULL_TOKENS)


def _content(lines: DataFrame) -> list[Column]:
    """All columns but the row key, as text."""
    return [F.col(c).cast("string") for c in lines.columns if c != "row_key"]


def content_digest(lines: DataFrame) -> Column:
    """A digest of all columns but the row key, nulls told apart from empty text.

    It is text, as Spark knows that to be never null. It would digest every line to look for nulls in binary digests.
    """
    return F.md5(F.concat(*[F.coalesce(F.concat(F.length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in _content(lines)]))


def split_by_likeness(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``lines`` that may equal another one, and those that surely don't.

    Only a short hash of each line is moved to tell. The hashes found more than once are broadcast by their place among
    :data:`HASH_PLACES`, so that table stays small however many lines repeat. A shared place makes a line at most a candidate.
    """
    content_hash = F.xxhash64(*_content(lines))
    places = lines.groupBy(content_hash.alias("content_hash")).agg(F.count("*").alias("copies")).where("copies > 1") \
        .select(F.pmod("content_hash", F.lit(HASH_PLACES)).alias("shared_place")).distinct()
    shares_place = F.pmod(content_hash, F.lit(HASH_PLACES)) == F.col("shared_place")
    alike, single = (lines.join(F.broadcast(places), shares_place, how) for how in ("left_semi", "left_anti"))
    return alike, single


def with_faults(lines: DataFrame) -> DataFrame:
    """``lines`` with the names of their faults in ``faults``, sorted and joined by commas; empty for sound lines.

    Of equal lines, all but the one with the smallest row key are ``repeated``. Lines that can't equal another stay where
    they are read. The others are counted per task before they are moved, and only those that do repeat are looked up again.
    """
    alike, single = split_by_likeness(lines)
    first = alike.groupBy(content_digest(lines).alias("content")).agg(F.min("row_key").alias("first_key"), F.count("*").alias("copies")) \
        .where("copies > 1").select("content", "first_key")
    rows = alike.withColumn("content", content_digest(lines)).join(first, "content", "left").drop("content") \
        .unionByName(single.withColumn("first_key", F.lit(None).cast("string")))
    timed = with_parsed_times(rows, TIME_COLUMNS)
    meant = F.element_at(F.create_map(*[F.lit(x) for pair in STATUS_OF_CODE.items() for x in pair]), F.col("codigo_situacao"))
    unreadable = F.lit(False)
    for time, text in TIME_COLUMNS.items():
        unreadable = unreadable | (is_written(F.col(text)) & F.col(time).isNull())
    faults = {
        "closed_before_opened": F.col("closed_at") < F.col("opened_at"),
        "hold_reversed": F.col("hold_end") < F.col("hold_start"),
        "no_office": F.coalesce(trim_ws(F.col("oficina")), F.lit("")) == "",
        "no_opening": F.col("opened_at").isNull(),
        "no_order_id": F.coalesce(trim_ws(F.col("os")), F.lit("")) == "",
        "repeated": F.col("row_key") > F.col("first_key"),
        "status_conflict": meant != classify_status(F.col("situacao")),
        "unreadable_time": unreadable,
    }
    named = F.concat_ws(", ", *[F.when(fault, F.lit(name)) for name, fault in sorted(faults.items())])
    return timed.select(*lines.columns, named.alias("faults"))

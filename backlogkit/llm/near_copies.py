"""Near-copies of documents by SimHash, linked through the generalised pigeonhole principle.

If two 64-bit fingerprints differ in at most ``k`` bits and the bits are split
into partitions with thresholds t_i whose (t_i + 1) add up to k + 1, the two
differ by at most t_i bits in some partition i. So only fingerprints that agree
there need comparing. Correlated bits share a partition, and the thresholds are
chosen by dynamic programming on the candidates each would bring, estimated
from the bit statistics of all fingerprints.

A crowded signature is never expanded into pairs. Its fingerprints are matched
on the whole 64 bits instead: each is written under every value up to k/2 bits
away, and those that share such a value are near each other. That is exact, and
a value can gather only as many fingerprints as it has neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backlogkit.llm.components import connected_components

SHINGLE_WORDS, MAX_BITS = 3, 2
BITS = 64
#: Fingerprints under one signature that are compared pair by pair; larger groups take the other exact way.
CROWD = 32
#: Cost of writing one signature, in candidate comparisons.
SIGNATURE_COST = 1.0

_BYTE_BITS = np.unpackbits(np.arange(256, dtype="u1")[:, None], axis=1, bitorder="little").astype("i8")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash over hashed word shingles, as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z fold, only ASCII white space splits
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingles: Iterator[bytes] = iter(words)
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    columns = hashes.view("u1").reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` of a text column."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text.cast("string"))


def bit_agreement(prints: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Over all rows of ``prints``: their number, how often each bit is set, and the correlation of the bits."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = np.zeros((BITS, BITS))
        rows = 0
        for batch in batches:
            bits = np.unpackbits(batch["print"].to_numpy("<i8").view("u1").reshape(-1, 8), axis=1,
                                 bitorder="little").astype("f4")
            both += bits.T @ bits
            rows += len(bits)
        yield pd.DataFrame({"bit": range(BITS), "rows": rows, "both": list(both)})

    counted = (prints.mapInPandas(count, "bit int, rows long, both array<double>")
               .select("bit", "rows", F.posexplode("both").alias("other", "n"))
               .groupBy("bit", "other").agg(F.sum("rows").alias("rows"), F.sum("n").alias("n")).collect())
    both = np.zeros((BITS, BITS))
    for row in counted:
        both[row["bit"], row["other"]] = row["n"]
    rows = counted[0]["rows"] if counted else 0
    share = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    return rows, share, (both / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)


def group_bits(correlation: np.ndarray, count: int) -> list[list[int]]:
    """Split the bits into ``count`` partitions of about equal width, each grown by its most correlated bit."""
    left, groups = list(range(len(correlation))), []
    for remaining in range(count, 0, -1):
        width = len(left) // remaining
        group = [left.pop(0)]
        while len(group) < width:
            closest = max(left, key=lambda b: (np.abs(correlation[b, group]).sum(), -b))
            left.remove(closest)
            group.append(closest)
        groups.append(sorted(group))
    return groups


def _signatures(width: int, threshold: int) -> int:
    flips, count = 1, 1
    for i in range(1, -(-threshold // 2) + 1):
        flips = flips * (width - i + 1) // i
        count += flips
    return count


def allot_thresholds(rows: int, share: np.ndarray, groups: Sequence[Sequence[int]], max_bits: int) -> tuple[float, list[int]]:
    """Cheapest thresholds, one per partition (-1: not used), and their cost for one fingerprint.

    The candidates a threshold brings are estimated from how often each bit of two fingerprints agrees.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        apart = np.ones(1)  # chance that two fingerprints differ by 0, 1, ... bits in this partition
        for bit in group:
            agree = share[bit] ** 2 + (1 - share[bit]) ** 2
            apart = np.convolve(apart, [agree, 1 - agree])
        costs = {-1: 0.0}
        for threshold in range(max_bits + 1):
            reach = 2 * -(-threshold // 2)
            costs[threshold] = SIGNATURE_COST * _signatures(len(group), threshold) + rows * apart[:reach + 1].sum()
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for threshold, more in costs.items():
                total = used + threshold + 1
                if total <= max_bits + 1 and (total not in step or cost + more < step[total][0]):
                    step[total] = (cost + more, [*chosen, threshold])
        best = step
    return best[max_bits + 1]


def _mask(bits: Sequence[int]) -> int:
    """A signed 64-bit number with ``bits`` set."""
    mask = sum(1 << b for b in bits)
    return mask - (1 << 64) if mask >> 63 else mask


def _flips(bits: Sequence[int], most: int) -> list[int]:
    """All masks that set up to ``most`` of ``bits``."""
    return [_mask(chosen) for n in range(most + 1) for chosen in combinations(bits, n)]


def _links_to_smallest(groups: DataFrame) -> DataFrame:
    """Link all members of a group (``near``, an array) to its smallest."""
    low = F.array_min("near")
    return groups.select(F.explode("near").alias("a"), low.alias("b")).where("a != b")


def links(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect exactly those with a chain of steps of ``max_bits``.

    ``prints`` has one row per distinct fingerprint (print long).
    """
    rows, share, correlation = bit_agreement(prints)
    plans = [(allot_thresholds(rows, share, groups, max_bits), groups)
             for groups in (group_bits(correlation, n) for n in range(1, max_bits + 2))]
    (_, thresholds), groups = min(plans, key=lambda plan: plan[0][0])

    def signatures(part: int, bits: Sequence[int], threshold: int) -> Column:
        own = F.col("print").bitwiseAND(F.lit(_mask(bits)))
        flips = F.array(*map(F.lit, _flips(bits, -(-threshold // 2)))).cast("array<long>")
        return F.transform(flips, lambda f: F.struct(F.lit(part).alias("part"), own.bitwiseXOR(f).alias("signature")))

    signed = [signatures(i, bits, t) for i, (bits, t) in enumerate(zip(groups, thresholds)) if t >= 0]
    key = ["part", "signature"]
    probes = prints.select("print", F.explode(F.concat(*signed)).alias("at")).select("print", "at.*")
    shared = probes.groupBy(*key).count().where("count > 1")
    met = probes.join(shared, key).checkpoint()

    few = met.where(F.col("count") <= crowd).groupBy(*key).agg(F.sort_array(F.collect_list("print")).alias("near"))
    pairs = F.flatten(F.transform("near", lambda a: F.transform(
        F.filter("near", lambda b: (b > a) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)),
        lambda b: F.struct(b.alias("a"), a.alias("b")))))
    verified = few.select(F.explode(pairs).alias("link")).select("link.*")

    around = F.array(*map(F.lit, _flips(range(BITS), max_bits // 2))).cast("array<long>")
    crowded = met.where(F.col("count") > crowd).select("print").distinct()
    near = (crowded.select("print", F.explode(around).alias("flip"))
            .groupBy(F.col("print").bitwiseXOR(F.col("flip")).alias("value"))
            .agg(F.collect_set("print").alias("near")).where(F.size("near") > 1))
    crowd_links = _links_to_smallest(near)
    if max_bits % 2:  # the odd bit: one side may be a flip further away
        further = F.array(*map(F.lit, _flips(range(BITS), max_bits // 2 + 1))).cast("array<long>")
        value = F.col("print").bitwiseXOR(F.col("flip")).alias("value")
        reached = crowded.select("print", F.explode(further).alias("flip")).select("print", value)
        standing = crowded.select(F.col("print").alias("other"), F.explode(around).alias("flip")) \
            .select("other", F.col("other").bitwiseXOR(F.col("flip")).alias("value"))
        crowd_links = reached.join(standing, "value").where("print > other") \
            .select(F.col("print").alias("a"), F.col("other").alias("b"))
    return reduce(DataFrame.union, [verified, crowd_links]).distinct()


def _fingerprinted(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """The id and fingerprint of every row of ``docs``: (doc_id, print)."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       fingerprint_column(F.col(text_col), shingle_words).alias("print"))


def _rooted(marked: DataFrame, max_bits: int) -> DataFrame:
    """The group of every distinct fingerprint: (print, low, root), ``low`` being its smallest document id."""
    classes = marked.groupBy("print").agg(F.min("doc_id").alias("low")).checkpoint()
    roots = connected_components(links(classes.select("print"), max_bits))
    return classes.join(roots.withColumnRenamed("node", "print"), "print", "left") \
        .withColumn("root", F.coalesce("root", "print"))


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every document: (doc_id, fingerprint, component_id).

    Documents link when their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the smallest
    id reachable over links. Texts that are null, empty or blank have the fingerprint 0 and link like others.
    Repeated rows each keep their row. A null id stays null and never names a group, so a group without any id
    has a null ``component_id``. An empty table gives no rows. Other columns are ignored.
    """
    marked = _fingerprinted(docs, shingle_words, id_col, text_col).checkpoint()
    rooted = _rooted(marked, max_bits)
    named = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    by_print = rooted.join(named, "root").select("print", "component_id")
    return marked.join(by_print, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near-copies: exactly one row of each group stays, with all columns as they are.

    It is the one with the smallest ``doc_id``; a row without an id stays only if its whole group has none. Rows
    that share an id but not a text are different documents. An empty table gives no rows.
    """
    marked = _fingerprinted(docs, shingle_words, "doc_id", "text")
    smallest = F.min(F.struct(F.col("low").isNull().alias("unnamed"), "low", "print")).alias("first")
    firsts = _rooted(marked.checkpoint(), max_bits).groupBy("root").agg(smallest) \
        .select(F.struct(F.col("first.low").alias("doc_id"), F.col("first.print").alias("print")).alias("place"))
    # The id and the fingerprint as one key: nulls meet in it, and a group of copies spreads over its ids.
    place = F.struct(F.col("doc_id").cast("long").alias("doc_id"),
                     fingerprint_column(F.col("text"), shingle_words).alias("print"))
    placed = docs.select(F.struct("*").alias("row"), place.alias("place"))
    return placed.join(firsts, "place", "left_semi").dropDuplicates(["place"]).select("row.*")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_copy_groups(spark.read.parquet(f"{tables}/documents.parquet"))

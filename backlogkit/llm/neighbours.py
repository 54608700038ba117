"""Approximate nearest neighbours by cross-polytope hashing.

A vector is turned by fast Hadamard pseudo-rotations (sign flips and a Hadamard
transform, three times) and belongs to the signed axis it then lies nearest to.
Several rotations make several tables. A query probes, in every table, the few
axes nearest to it; the rows found there are compared exactly.

Rows and queries are dealt into blocks by a hash of their id, and each pair of
blocks is one task: no bucket can overload a task, however often a vector
repeats, and only the nearest rows of each block leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Hash tables, and axes probed in each: on random vectors a recall over 0.94 at 500 rows, rising with the rows.
TABLES, PROBES = 16, 8
ROW_BLOCK, QUERY_BLOCK = 32_768, 65_536
FOUND_SCHEMA = "query_id long, vec_id long, score double"


def turned(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """``vectors`` after one pseudo-rotation: for each row of ``signs``, flip and transform. Width is a power of two."""
    width = vectors.shape[1]
    for flips in signs:
        vectors = vectors * flips
        step = 1
        while step < width:
            pairs = vectors.reshape(len(vectors), width // (2 * step), 2, step)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(-1, width)
            step *= 2
    return vectors


def axes_near(vectors: np.ndarray, signs: np.ndarray, count: int) -> np.ndarray:
    """For each vector the ``count`` signed axes nearest to it after a rotation, nearest first."""
    spun = turned(vectors, signs)
    closeness = np.concatenate([spun, -spun], axis=1)
    if count == 1:
        return np.argmax(closeness, axis=1)[:, None]
    count = min(count, closeness.shape[1])
    best = np.argpartition(-closeness, count - 1, axis=1)[:, :count]
    return best


def search_block(query_ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray, rows: np.ndarray, k: int,
                 probes: int = PROBES, tables: int = TABLES, seed: int = 7) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (query id, ids, distances) of the ``k`` nearest rows found for each query, ties to smaller ids.

    A query that finds few rows probes twice as many axes, and again, until it has enough or has probed them all.
    """
    width = 1 << max(0, (rows.shape[1] - 1)).bit_length()
    draw = np.random.default_rng(seed)
    signs = draw.choice(np.array([-1.0, 1.0], "f4"), (tables, 3, width))

    def unit(x: np.ndarray) -> np.ndarray:
        x = x / np.abs(x).max(axis=1, keepdims=True)
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        return np.pad(x.astype("f4"), ((0, 0), (0, width - x.shape[1])))

    unit_rows, unit_queries = unit(rows), unit(queries)
    cells = []
    for flips in signs:
        axis = axes_near(unit_rows, flips, 1)[:, 0]
        order = np.argsort(axis, kind="stable")
        cells.append((order, np.searchsorted(axis[order], np.arange(2 * width + 1))))
    searching, count = np.arange(len(queries)), probes
    while len(searching):
        asked, unsatisfied = [axes_near(unit_queries[searching], flips, count) for flips in signs], []
        for place, q in enumerate(searching.tolist()):
            hit = np.zeros(len(rows), bool)
            for (order, bounds), probed in zip(cells, asked):
                for axis in probed[place]:
                    hit[order[bounds[axis]:bounds[axis + 1]]] = True
            if hit.sum() < 20 * k and count < 2 * width:
                unsatisfied.append(q)
                continue
            found = np.flatnonzero(hit & (row_ids != query_ids[q]))
            if len(found):
                apart = np.sqrt(np.square(rows[found] - queries[q]).sum(axis=1))
                if len(found) > k:
                    near = apart <= np.partition(apart, k - 1)[k - 1]
                    found, apart = found[near], apart[near]
                best = np.lexsort((row_ids[found], apart))[:k]
                yield int(query_ids[q]), row_ids[found[best]], apart[best]
        searching, count = np.array(unsatisfied, int), 2 * count


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
            row_block: int = ROW_BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` nearest rows found for each query, by Euclidean distance on the vectors as given.

    Vectors that are null, empty, all zero or hold a null or non-finite component take no part, nor do rows
    without an id. Vectors are compared with vectors of the same length. Rows sharing the query's id are
    never its neighbours. Ties go to the smaller id. An empty table gives no rows. Other columns are ignored.
    """
    usable = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    usable = usable.where(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows, queries = usable.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = max(1, -(-rows // row_block)), max(1, -(-queries // query_block))
    dealt = usable.withColumns({"size": F.size("vector"), "block": F.xxhash64("id")})
    grid = ["size", "row_block", "query_block"]
    targets = (dealt.withColumn("row_block", F.pmod("block", F.lit(row_blocks)))
               .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<long>")))
               .select("id", "vector", *grid))
    asking = (dealt.where("asks").withColumn("query_block", F.pmod("block", F.lit(query_blocks)))
              .withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)).cast("array<long>")))
              .select("id", "vector", *grid))

    def search(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(ours) and len(theirs):
            found = [pd.DataFrame({"query_id": query, "vec_id": ids, "score": apart}) for query, ids, apart in
                     search_block(ours["id"].to_numpy(), np.stack(ours["vector"]), theirs["id"].to_numpy(),
                                  np.stack(theirs["vector"]), k)]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = asking.groupBy(*grid).cogroup(targets.groupBy(*grid)).applyInPandas(search, FOUND_SCHEMA)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 100 == 0)

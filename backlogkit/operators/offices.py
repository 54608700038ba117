"""Suggest which listed office an unknown spelling may mean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: The match keys of a missing office.
UNNAMED = ("", "NAO INFORMADA")


def near_keys(keys: DataFrame, listed: DataFrame, most: int) -> DataFrame:
    """Pairs (office_key, suggestion, distance) of both lists that differ by ``most`` edits at most.

    A listed key is cut into ``most`` + 1 even parts. An edit spoils one part at most, so in any key that is near
    enough one part stands unchanged, moved by ``most`` places at most. Only keys that share such a part are compared.
    """
    start, stop = f"(size * part div {most + 1})", f"(size * (part + 1) div {most + 1})"
    parts = F.expr(f"""
        transform(sequence(0, {most}), part -> transform(array(length(suggestion)), size ->
            struct(size, part, substring(suggestion, {start} + 1, {stop} - {start}) AS text)))""")
    own = F.length("office_key")
    probes = F.expr(f"""
        flatten(transform(sequence(greatest(own - {most}, 0), own + {most}), size ->
            flatten(transform(sequence(0, {most}), part ->
                transform(sequence(greatest({start} - {most}, 0), least({start} + {most}, own)), at ->
                    struct(size, part, substring(office_key, at + 1, {stop} - {start}) AS text))))))""")
    shared = ["size", "part", "text"]
    indexed = listed.select("suggestion", F.inline(F.flatten(parts)).alias(*shared))
    probing = keys.withColumn("own", own).select("office_key", F.inline(F.array_distinct(probes)).alias(*shared))
    pairs = probing.join(indexed, shared).select("office_key", "suggestion").distinct()
    return pairs.withColumn("distance", F.levenshtein("office_key", "suggestion", most)).where("distance >= 0")


def suggest_offices(unmatched: DataFrame, allow_keys: DataFrame, client_keys: DataFrame, distance: int = 3,
                    suggestions: int = 3) -> DataFrame:
    """For every unmatched office, the nearest keys of each list that lacks it.

    ``unmatched`` has office_key, lines, in_allowlist and in_client_map. Offices without a name get no suggestion.
    """
    missing = unmatched.where(~F.col("office_key").isin(*UNNAMED))
    ranking = Window.partitionBy("office_key").orderBy("distance", "suggestion")

    def of_list(name: str, keys: DataFrame) -> DataFrame:
        listed = keys.where("office_key != ''").select(F.col("office_key").alias("suggestion")).distinct()
        wanted = missing.where(f"not in_{name}").select("office_key", "lines")
        near = near_keys(wanted.select("office_key"), listed, distance)
        ranked = near.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= suggestions)
        return ranked.join(wanted, "office_key").select(
            "office_key", F.lit(name).alias("list"), F.col("rank").cast("int").alias("rank"), "suggestion", "distance", "lines")

    return of_list("allowlist", allow_keys).unionByName(of_list("client_map", client_keys))

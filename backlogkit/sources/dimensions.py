"""Configuration dimensions: the active-office allowlist and the office-to-client map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlogkit.functions import office_key, trim_ws
from backlogkit.sources.tables import require_columns


def allowlist_keys(allowlist: DataFrame) -> DataFrame:
    """Distinct canonical keys of the usable allowlist entries.

    Null and blank entries are dropped; '-' keeps its (empty) key. Spelling
    variants and repeats collapse into one key.
    """
    require_columns(allowlist, "office_allowlist")
    return (allowlist
            .where(F.col("office").isNotNull() & (trim_ws(F.col("office")) != ""))
            .select(office_key("office").alias("office_key"))
            .distinct())


def client_entries(client_map: DataFrame) -> DataFrame:
    """Usable office-to-client entries with their canonical office key."""
    require_columns(client_map, "client_map")
    return (client_map
            .where(F.col("office").isNotNull() & F.col("client").isNotNull())
            .select("position", "office", "client", office_key("office").alias("office_key")))


def first_mapping_wins(entries: DataFrame) -> DataFrame:
    """One client per canonical office: the entry with the smallest position."""
    return (entries.groupBy("office_key")
            .agg(F.min_by("client", "position").alias("client"),
                 F.min("position").alias("position")))

"""Office allowlist, client attribution and the earliest order per client."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from backlogkit.functions import office_key


def with_office_key(df: DataFrame) -> DataFrame:
    """Add the canonical match key of ``office``."""
    return df.withColumn("office_key", office_key("office"))


def allowlisted_lines(clean: DataFrame, allow_keys: DataFrame) -> DataFrame:
    """Clean lines whose office key is on the allowlist (strict: an empty list passes nothing).

    The allowlist is a small table; Spark picks the join from its size.
    """
    return with_office_key(clean).join(allow_keys, "office_key", "left_semi")


def attach_client(orders: DataFrame, first_map: DataFrame) -> DataFrame:
    """Orders with the client of their office key; orders of unmapped offices drop out."""
    mapping = first_map.select("office_key", "client")
    return with_office_key(orders).join(mapping, "office_key", "inner").drop("office_key")


def earliest_per_client(attached: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One whole row per (client, order_id): the earliest opening, nulls last, then the
    smallest office text. Rows are never merged.

    Spark pushes the ``row_number() == 1`` limit below the shuffle
    (``WindowGroupLimit``), so each map task sends at most one row per key.
    """
    w = Window.partitionBy(*by, "client", "order_id").orderBy(
        F.col("opened_at").asc_nulls_last(), F.col("office").asc())
    return (attached.withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") == 1).drop("_pick"))

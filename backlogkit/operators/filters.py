"""Dashboard filters: facet values, value-list filters, category, requisition, search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlogkit.functions.status import ON_HOLD, OPEN
from backlogkit.operators.backlog import hold_tag_of
from backlogkit.operators.ordering import ordered_rank
from backlogkit.operators.reports import equipment_value
from backlogkit.params import FacetFilters

def facets() -> dict[str, Column]:
    """Facet name → how its value is read from an order row."""
    return {
        "client": F.col("client"),
        "maint_type": F.col("maint_type"),
        "equipment": F.col("equipment"),
        "hold_tag": hold_tag_of(F.col("hold_reason")),
    }


def facet_values(period_orders: DataFrame) -> DataFrame:
    """Distinct (facet, value) pairs offered by the filters.

    Taken from the period's client orders before any other filter, so closed
    orders contribute values.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("facet"), value.cast("string").alias("value"))
                      for name, value in facets().items()])
    return period_orders.select(F.inline(pairs)).distinct()


def filter_facets(backlog: DataFrame, filters: FacetFilters) -> DataFrame:
    """Rows whose hold tag, client, type and equipment are each in their list.

    An unset list does not restrict; an empty one passes nothing.
    """
    out = backlog
    for facet, selection in filters.lists().items():
        if selection is None:
            continue
        values = sorted(set(selection))
        out = out.where(facets()[facet].isin(values) if values else F.lit(False))
    return out


def filter_category(backlog: DataFrame, category: str) -> DataFrame:
    """Only ABERTA, only PENDENTE, or every row for 'all'."""
    return backlog if category == "all" else backlog.where(F.col("category") == category)


def filter_requisition(backlog: DataFrame, only_requisition: bool) -> DataFrame:
    return backlog.where(F.col("has_requisition")) if only_requisition else backlog


def apply_filters(backlog: DataFrame, filters: FacetFilters) -> DataFrame:
    """All dashboard filters together."""
    out = filter_facets(backlog, filters)
    out = filter_category(out, filters.category)
    return filter_requisition(out, filters.only_requisition)


def filter_summary(backlog: DataFrame, values: DataFrame, filters: FacetFilters) -> DataFrame:
    """Valid selected values per facet, and the number of rows passing every filter."""
    counts = []
    for facet, name in (("client", "clients"), ("maint_type", "types"),
                        ("equipment", "equipment"), ("hold_tag", "hold_tags")):
        selection = filters.lists()[facet]
        cond = F.col("facet") == facet
        if selection is not None:
            cond = cond & F.col("value").isin(sorted(set(selection))) if selection else F.lit(False)
        counts.append(F.count_if(cond).cast("bigint").alias(name))
    rows = apply_filters(backlog, filters).agg(F.count("*")).scalar()
    return values.agg(*counts).withColumn("rows", rows.cast("bigint"))


def facet_counts(backlog: DataFrame, values: DataFrame, filters: FacetFilters) -> DataFrame:
    """For every filter value, the backlog orders it would give under all other filters.

    ``values`` are those of :func:`facet_values`; the two categories are added. A row counts for every facet if it
    passes all filters, and for a single one if only that facet's own filter stops it, so one pass over the
    backlog serves all facets.
    """
    own = {facet: (value, F.lit(True) if selection is None else F.lit(False) if not selection else
                   value.isin(sorted(set(selection))))
           for facet, value in facets().items() for selection in [filters.lists()[facet]]}
    category = F.col("category")
    own["category"] = category, F.lit(True) if filters.category == "all" else category == filters.category
    passed = filter_requisition(backlog, filters.only_requisition).select("order_id", *[
        F.struct(F.lit(facet).alias("facet"), value.alias("value"), passes.alias("passes")).alias(facet)
        for facet, (value, passes) in own.items()])
    checks = F.array(*own)
    failed = F.size(F.filter(checks, lambda c: ~c["passes"]))
    counted = passed.select("order_id", F.inline(F.filter(checks, lambda c: (failed == 0) | ((failed == 1) & ~c["passes"])))) \
        .groupBy("facet", "value").agg(F.count_distinct("order_id").alias("orders"))
    offered = values.select("facet", "value").unionByName(values.sparkSession.createDataFrame(
        [("category", OPEN), ("category", ON_HOLD)], "facet string, value string"))
    selected = F.lit(True)
    for facet, selection in {**filters.lists(), "category": None if filters.category == "all" else [filters.category]}.items():
        if selection is not None:
            chosen = F.col("value").isin(sorted(set(selection))) if selection else F.lit(False)
            selected = selected & ((F.col("facet") != facet) | chosen)
    return offered.join(counted, ["facet", "value"], "left").select(
        "facet", "value", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), selected.alias("selected"))


def search_facets(values: DataFrame, facet: str, q: str) -> DataFrame:
    """Values of ``facet`` containing ``q`` literally, ignoring case but not accents."""
    return (values.where((F.col("facet") == facet) & F.lower("value").contains(q.lower()))
            .select("facet", F.lit(q).alias("q"), "value"))


def facet_selection(values: DataFrame, facet: str, selection: list[str]) -> DataFrame:
    """Available values of ``facet`` with whether the saved selection holds them."""
    selected = F.col("value").isin(sorted(set(selection))) if selection else F.lit(False)
    return (values.where(F.col("facet") == facet)
            .select("value", selected.alias("selected"), (~selected).alias("inverted")))


def equipment_choices(backlog: DataFrame) -> DataFrame:
    """Distinct equipment values of ``backlog`` as its equipment report labels them, ranked in code-point order."""
    values = backlog.select(equipment_value().alias("equipment")).distinct()
    return ordered_rank(values, [F.col("equipment").asc()]).select("rank", "equipment")

"""The sales fact: building rows from structured sales and replacing a window.

``build_fact`` keeps every structured row in the window or undated and looks
up its five dimension keys by label.  Labels come from the sale, so a label
with no member keeps its text and gets a NULL key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.windows import window_or_undated
from martwright.operators.joins import DEFAULT_BROADCAST_BYTES, lookup_join, measure
from martwright.schemas import FACT_COLUMNS

# Dimension kind -> (structured label column, dimension key column, fact key column, fact label column).
FACT_LOOKUPS = {
    "product": ("product_name", "name", "product_id", "product_name"),
    "category": ("category", "name", "category_id", "category_name"),
    "customer": ("customer_email", "email", "customer_email_id", "customer_email"),
    "region": ("region", "name", "region_id", "region_name"),
    "status": ("status", "name", "status_id", "status_name"),
}

BUILT_COLUMNS = [c for c in FACT_COLUMNS if c != "id"]


def build_fact(
    structured: DataFrame,
    dims: dict[str, DataFrame],
    start,
    end,
    keep_cols: list[str] | None = None,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    dim_bytes: dict[str, int] | None = None,
) -> DataFrame:
    """Fact rows for the structured rows dated in ``[start, end]`` or undated (all rows when both are None).

    Returns the 15 non-id fact columns (plus ``keep_cols`` when given).  The
    row count of the filtered input is preserved: every label resolves to at
    most one id and every join is a left join.
    """
    rows = structured
    if start is not None or end is not None:
        rows = rows.where(window_or_undated(F.col("sale_date"), start, end))
    if dim_bytes is None:
        dim_bytes = measure({kind: (dims[kind], key) for kind, (_, key, _, _) in FACT_LOOKUPS.items()})
    for kind, (label, key, id_col, _) in FACT_LOOKUPS.items():
        size = dim_bytes.get(kind)
        rows = lookup_join(rows, dims[kind], label, key, id_col, max_broadcast_bytes, size)
    labels = {fact_label: F.col(label) for label, _, _, fact_label in FACT_LOOKUPS.values()}
    built = [labels[c].alias(c) if c in labels else F.col(c) for c in BUILT_COLUMNS]
    return rows.select(*built, *(keep_cols or []))


def mart_view(fact: DataFrame, name: str | None = "sales_mart") -> DataFrame:
    """The 16 fact columns in their fixed order, registered as a temporary view when ``name`` is given."""
    mart = fact.select(*FACT_COLUMNS)
    if name:
        mart.createOrReplaceTempView(name)
    return mart

"""Insert-only dimensions: choosing members and adding the unseen ones.

Members come from the structured rows dated inside the load window; undated
rows never create members.  Matching is exact, so differently cased labels are
different members.  Existing members keep their ids and are never changed or
removed; new members get ids above the dimension's high-water mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.cleaning import OTHER_CATEGORY, UNKNOWN_PRODUCT, UNKNOWN_REGION
from martwright.functions.windows import window_dated
from martwright.operators.keys import Numbered, number_rows

# Dimension kind -> (structured column, label that never becomes a member).
MEMBER_SOURCES = {
    "product": ("product_name", UNKNOWN_PRODUCT),
    "category": ("category", OTHER_CATEGORY),
    "customer": ("customer_email", None),
    "region": ("region", UNKNOWN_REGION),
    "status": ("status", None),
}


def candidate_members(structured: DataFrame, kind: str, start, end, key: str = "name") -> DataFrame:
    """Distinct labels of one dimension among structured rows dated in ``[start, end]``.

    ``distinct`` aggregates map-side first, so a label that fills a third of
    the rows is reduced to one row per task before the shuffle.
    """
    col, excluded = MEMBER_SOURCES[kind]
    label = F.col(col)
    keep = window_dated(F.col("sale_date"), start, end) & label.isNotNull()
    if excluded is not None:
        keep = keep & (label != F.lit(excluded))
    return structured.where(keep).select(label.alias(key)).distinct()


def dim_product(structured: DataFrame, start, end) -> DataFrame:
    """Candidate products: distinct cleaned names in the window, except ``Unknown``."""
    return candidate_members(structured, "product", start, end)


def dim_category(structured: DataFrame, start, end) -> DataFrame:
    """Candidate categories: distinct cleaned categories in the window, except ``Other``."""
    return candidate_members(structured, "category", start, end)


def dim_customer(structured: DataFrame, start, end) -> DataFrame:
    """Candidate customers: distinct valid cleaned emails in the window."""
    return candidate_members(structured, "customer", start, end, key="email")


def dim_region(structured: DataFrame, start, end) -> DataFrame:
    """Candidate regions: distinct cleaned regions in the window, except ``Unknown``."""
    return candidate_members(structured, "region", start, end)


def dim_status(structured: DataFrame, start, end) -> DataFrame:
    """Candidate statuses: distinct cleaned statuses in the window, ``unknown`` included."""
    return candidate_members(structured, "status", start, end)


def new_members(existing: DataFrame, candidates: DataFrame, key: str, start_after: int) -> Numbered:
    """Candidates that ``existing`` lacks, numbered from ``start_after + 1`` in key order.

    The anti-join leaves existing members untouched, so running it again with
    the same candidates adds nothing.
    """
    unseen = candidates.select(key).where(F.col(key).isNotNull()).distinct().join(
        existing.select(key), key, "left_anti"
    )
    return number_rows(unseen, start_after, order_by=[key])


def all_candidates(structured: DataFrame, start, end, keys: dict[str, str]) -> DataFrame:
    """Candidate members of every dimension at once, as (kind, member) rows.

    The five labels of each row dated in the window are stacked and made
    distinct in one shuffle (combined map-side), instead of one pass per
    dimension.  ``keys`` maps each kind to its natural key column name.
    """
    dated = structured.where(window_dated(F.col("sale_date"), start, end))
    pairs = F.array(
        *[F.struct(F.lit(kind).alias("kind"), F.col(col).alias("member")) for kind, (col, _) in MEMBER_SOURCES.items()]
    )
    stacked = dated.select(F.inline(pairs))
    keep = F.col("member").isNotNull()
    for kind, (_, excluded) in MEMBER_SOURCES.items():
        if excluded is not None:
            keep = keep & ~((F.col("kind") == kind) & (F.col("member") == F.lit(excluded)))
    return stacked.where(keep).distinct()


def number_new_members(candidates: DataFrame, existing: DataFrame, start_after: dict[str, int]) -> tuple[DataFrame, dict[str, int]]:
    """Number the (kind, member) candidates that ``existing`` lacks, per kind above ``start_after[kind]``.

    Rows are numbered once in (kind, member) order across all kinds; each
    kind's first position (one small row per kind) turns global positions
    into per-kind ids.  Returns the numbered (kind, member, id) rows and the
    largest id per kind that received members.
    """
    unseen = candidates.join(existing.select("kind", "member"), ["kind", "member"], "left_anti")
    numbered = number_rows(unseen, 0, id_col="_pos", order_by=["kind", "member"])
    if not numbered.count:
        return numbered.rows.select("kind", "member", F.col("_pos").alias("id")), {}
    bounds = numbered.rows.groupBy("kind").agg(F.min("_pos").alias("lo"), F.count(F.lit(1)).alias("n")).collect()
    first = {r["kind"]: int(r["lo"]) for r in bounds}
    last = {r["kind"]: start_after.get(r["kind"], 0) + int(r["n"]) for r in bounds}
    base = F.lit(None).cast("bigint")
    for kind, lo in first.items():
        base = F.when(F.col("kind") == kind, F.lit(start_after.get(kind, 0) - lo + 1)).otherwise(base)
    rows = numbered.rows.select("kind", "member", (F.col("_pos") + base).cast("bigint").alias("id"))
    return rows, last

"""Distinct-count estimates stay within 5% of the exact counts."""

import os

from pyspark.sql import functions as F

from martwright.functions import cleaning as C
from martwright.plans import queries


def within(estimate: float, exact: int, tolerance: float = 0.05) -> bool:
    return abs(estimate - exact) <= tolerance * exact if exact else estimate == 0


def test_customers_per_month(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    mart = queries.mart_history(spark, folder)
    exact = dict(
        mart.where(F.col("sale_date").isNotNull() & F.col("customer_email").isNotNull())
        .groupBy(F.trunc("sale_date", "month").alias("m"))
        .agg(F.countDistinct("customer_email"))
        .collect()
    )
    got = {r["month"]: r["customers_estimate"] for r in queries.approx_distinct_customers(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(within(got[m], exact[m]) for m in exact)


def test_members_per_landing_date(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    land = queries.landing(spark, folder)
    p, e = C.clean_product(F.col("product_name")), C.clean_email(F.col("customer_email"))
    exact = {
        r[0]: (r[1], r[2])
        for r in land.groupBy(F.to_date("landed_at"))
        .agg(
            F.countDistinct(F.when(~p.bad & (p.clean != "Unknown"), p.clean)),
            F.countDistinct(F.when(~e.bad, e.clean)),
        )
        .collect()
    }
    got = {r[0]: (r[1], r[2]) for r in queries.approx_distinct_members(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, (products, customers) in exact.items():
        assert within(got[d][0], products) and within(got[d][1], customers), d

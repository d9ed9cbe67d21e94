"""Single-value cases of every cleaning rule, including values that must abort a strict load."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright.functions import cleaning as C

BAD = "BAD"

CASES = {
    C.clean_id: [(" 12 ", 12), ("", None), (None, None), ("12.0", BAD), ("2147483648", BAD), ("12a", BAD),
                 ("\t12", BAD), ("-7", -7), ("+3", 3)],
    C.clean_sale_date: [
        ("2024-01-05", dt.date(2024, 1, 5)), ("2024-1-5", dt.date(2024, 1, 5)), ("2024/01/05", dt.date(2024, 1, 5)),
        ("2024-01-05 10:00", dt.date(2024, 1, 5)), (" 2024-01-05", dt.date(2024, 1, 5)),
        ("2025/1/5 10:00", dt.date(2025, 1, 5)), ("invalid_date", None), (None, None),
        ("", dt.date(1, 1, 1)), ("   ", dt.date(1, 1, 1)), ("2024-02-30", BAD), ("junk", BAD),
        ("31.12.2025", BAD), ("yesterday", BAD), ("2024-01-051", BAD),
    ],
    C.clean_product: [("  Laptop  ", "Laptop"), ("laptop", "laptop"), ("  ", "Unknown"), (None, "Unknown"),
                      ("\tLaptop", "\tLaptop"), ("Čaj Ärmel", "Čaj Ärmel"), ("x" * 256, BAD), ("x" * 255, "x" * 255)],
    C.parse_number: [("$1,234.50", Decimal("1234.5")), ("1,5", Decimal("15")), ("1e3", Decimal("13")),
                     ("(5)", Decimal("5")), (".5", Decimal("0.5")), ("NaN", None), ("x", None), ("12.50 EUR", Decimal("12.5")),
                     ("1.2.3", BAD), ("-", BAD), ("1\\2", BAD), ("1-2", BAD)],
    C.clean_quantity: [("12.0", 12), ("2.5", 3), ("10000", 10000), ("10000.4", 0), ("999999", 0), ("-5", 0),
                       (None, 0), ("3 pcs", 3), ("1.2.3", BAD), ("x", 0)],
    C.clean_price: [("1.005", Decimal("1.01")), ("0.004", Decimal("0.00")), ("-3", Decimal("0.00")),
                    (None, Decimal("0.00")), ("99999999.99", Decimal("99999999.99")), ("99999999.995", BAD),
                    ("$12.345", Decimal("12.35")), ("123456789012.00", BAD), ("9" * 30, BAD), ("-" + "9" * 30, Decimal("0.00"))],
    C.clean_category: [("  ELECTRONICS  ", "Electronics"), ("home-office", "Home-Office"), ("other", "Other"),
                       ("", "Other"), (None, "Other"), ("home-office-plus", "Home-Office-Plus"), ("x" * 101, BAD)],
    C.clean_email: [("@example.com", "@example.com"), ("@.", "@."), (" A@b.c ", " A@b.c "), ("a.b@c", None),
                    ("test@", None), ("", None), (None, None), ("a@b." + "c" * 260, BAD)],
    C.clean_region: [("  SOUTH  ", "South"), ("north-east", "North-East"), ("MIDDLE EAST", "Middle East"),
                     ("sOUTH", "South"), (None, "Unknown"), ("y" * 51, BAD)],
    C.clean_discount: [("15%", Decimal("15.00")), ("100", Decimal("100.00")), ("99.999", Decimal("100.00")),
                       ("100.004", Decimal("0.00")), ("-1", Decimal("0.00")), (None, Decimal("0.00"))],
    C.clean_status: [(" COMPLETED ", "completed"), ("cancelled", "cancelled"), ("shipped", "unknown"),
                     ("", "unknown"), (None, "unknown"), (" Completed ", "completed")],
    C.clean_rating: [("0", Decimal("0.0")), ("4.96", Decimal("5.0")), ("5.04", None), ("-0.1", None),
                     ("-0.0", Decimal("0.0")), (None, None), ("7.0", None)],
}


@pytest.mark.parametrize("rule", list(CASES), ids=lambda r: r.__name__)
def test_rule_cases(spark, rule):
    cases = CASES[rule]
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(cases)], "i int, raw string")
    out = rule(F.col("raw"))
    got = {r["i"]: (r["clean"], r["bad"]) for r in df.select("i", out.clean.alias("clean"), out.bad.alias("bad")).collect()}
    for i, (raw, expected) in enumerate(cases):
        clean, bad = got[i]
        if expected == BAD:
            assert bad and clean is None, (raw, clean, bad)
        else:
            assert not bad and clean == expected, (raw, clean, expected)


def test_staged_cleaning_matches_single_rules(spark):
    rows = []
    for rule_cases in CASES.values():
        for raw, _ in rule_cases:
            rows.append(tuple([raw] * len(C.RULES)))
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in C.RULES))
    staged = C.with_cleaned(df, keep_raw=True).collect()
    single = df.select(
        *[C.RULES[c](F.col(c)).clean.alias(c) for c in C.RULES],
        *[C.RULES[c](F.col(c)).bad.alias("b_" + c) for c in C.RULES],
    ).collect()
    assert len(staged) == len(single)

    def key(r):
        return tuple(str(r[c]) for c in C.RULES)

    assert sorted(key(r) for r in staged) == sorted(key(r) for r in single)
    assert sorted(tuple(r["_bad_" + c] for c in C.RULES) for r in staged) == sorted(
        tuple(r["b_" + c] for c in C.RULES) for r in single
    )


def test_bad_columns_in_table_order(spark):
    df = spark.createDataFrame([("12a", "2025-02-30", "ok", "1.2.3", "1", None, None, None, None, None, "x")],
                               ", ".join(f"{c} string" for c in C.RULES))
    row = C.with_cleaned(df).select(C.bad_columns().alias("b"), "_bad").collect()[0]
    assert row["b"] == ["id", "sale_date", "quantity"]
    assert row["_bad"]

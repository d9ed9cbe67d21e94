"""Property tests: the Spark rules agree with a direct Python reading of the same rules."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.functions import cleaning as C
from martwright.functions.text import title_case

NUMBER_TEXT = st.text(alphabet="0123456789.-$, x\\e%", max_size=12)
LABEL_TEXT = st.text(alphabet="abcXYZ- '09\tÉé_.", max_size=14)
SHAPE = re.compile(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)")


def parse(raw):
    """(value, bad) as the number rules read ``raw``; value is None when missing."""
    if raw is None:
        return None, False
    text = re.sub(r"[^0-9.\-\\]", "", raw)
    if text == "":
        return None, False
    if not SHAPE.fullmatch(text):
        return None, True
    try:
        return Decimal(text), False
    except InvalidOperation:
        return None, True


def quantity(raw):
    v, bad = parse(raw)
    if bad:
        return "BAD"
    if v is None or v < 0 or v > 10000:
        return 0
    return int(v.quantize(Decimal(1), rounding=ROUND_HALF_UP))


def price(raw):
    v, bad = parse(raw)
    if bad:
        return "BAD"
    if v is None or v <= 0:
        return Decimal("0.00")
    r = v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return "BAD" if r > Decimal("99999999.99") else r


def rating(raw):
    v, bad = parse(raw)
    if bad:
        return "BAD"
    if v is None or v < 0 or v > 5:
        return None
    return v.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)


def title(s):
    return "".join(p[:1].upper() + p[1:].lower() for p in re.findall(r"[^\W_]+|(?:[\W_])+", s))


def spark_values(spark, values, rule):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    out = rule(F.col("raw"))
    rows = df.select("i", out.clean.alias("c"), out.bad.alias("b")).collect()
    return {r["i"]: ("BAD" if r["b"] else r["c"]) for r in rows}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), NUMBER_TEXT), min_size=1, max_size=40))
def test_number_rules_match_python(spark, values):
    for rule, expected in ((C.clean_quantity, quantity), (C.clean_price, price), (C.clean_rating, rating)):
        got = spark_values(spark, values, rule)
        for i, v in enumerate(values):
            assert got[i] == expected(v), (rule.__name__, v, got[i], expected(v))


@settings(max_examples=15, deadline=None)
@given(st.lists(LABEL_TEXT, min_size=1, max_size=40))
def test_title_case_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    got = {r["i"]: r["t"] for r in df.select("i", title_case(F.col("raw")).alias("t")).collect()}
    for i, v in enumerate(values):
        assert got[i] == title(v), (v, got[i], title(v))

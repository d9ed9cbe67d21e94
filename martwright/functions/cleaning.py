"""Cleaning rules for raw sales text.

Every rule maps one raw text column to a ``Cleaned(clean, bad)`` pair of
Spark columns.  ``clean`` is the typed value the structured table stores;
``bad`` is true exactly where a strict load would have to abort (a value that
cannot be parsed, or that does not fit its target type), and ``clean`` is then
NULL.  Rules repair values, they never drop or deduplicate rows.  All of them
are plain Spark expressions, so a whole row is cleaned inside one generated
code stage with no shuffle.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import space_trim, title_case


class Cleaned(NamedTuple):
    clean: Column
    bad: Column


# Values the cleaning rules rely on: sentinels for missing labels, the text
# that marks an unknown date, the status values kept as they are, and the
# widths of the target text columns.
UNKNOWN_PRODUCT = "Unknown"
OTHER_CATEGORY = "Other"
UNKNOWN_REGION = "Unknown"
UNKNOWN_STATUS = "unknown"
INVALID_DATE_TEXT = "invalid_date"
KEPT_STATUSES = ("completed", "pending", "cancelled")
PRODUCT_WIDTH = 255
CATEGORY_WIDTH = 100
EMAIL_WIDTH = 255
REGION_WIDTH = 50

# A blank date parses to a year-1 date, which lies outside every load window.
BLANK_DATE = dt.date(1, 1, 1)


def blank_date() -> Column:
    """:data:`BLANK_DATE` as a Spark literal (written out, since Python prints year 1 unpadded)."""
    return F.lit("0001-01-01").cast("date")

# Number text keeps only digits, '.', '-' and backslash; what is left must be
# an optional leading minus, digits and at most one point, with a digit.
_NUMBER_DROP = r"[^0-9.\-\\]"
_NUMBER_SHAPE = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_INT_SHAPE = r"^[+-]?[0-9]+\z"
# Year, month and day: four digits, a separator, one or two digits, a
# separator, one or two digits, then nothing or a non-digit and any tail.
_DATE_SHAPE = r"(?s)^\s*([0-9]{4})[^0-9]([0-9]{1,2})[^0-9]([0-9]{1,2})([^0-9].*)?$"
# The usual form of a date, which a cast reads without taking the text apart.
_ISO_DATE = r"^ *[1-9][0-9]{3}-[0-9]{2}-[0-9]{2} *\z"

_NUMERIC = "decimal(38,18)"


class NumberParts(NamedTuple):
    """What a number rule needs from its raw text; each part is computed once per row."""

    text: Column  # raw text with everything but digits, '.', '-' and backslash removed
    shaped: Column  # the remainder is a well-formed number
    value: Column  # the remainder as decimal(38,18); NULL when empty, malformed or too large


class ParsedNumber(NamedTuple):
    value: Column  # decimal(38,18); NULL when missing, malformed or too large
    bad: Column  # malformed remainder
    huge: Column  # well formed but beyond decimal(38,18)
    negative: Column


def strip_number(raw: Column) -> Column:
    return F.regexp_replace(raw, _NUMBER_DROP, "")


def number_parts(text: Column) -> NumberParts:
    """Parts of a stripped number text (see :func:`strip_number`)."""
    return NumberParts(text, text.rlike(_NUMBER_SHAPE), F.nullif(text, F.lit("")).try_cast(_NUMERIC))


def _number(p: NumberParts) -> ParsedNumber:
    present = p.text.isNotNull() & (p.text != "")
    bad = F.coalesce(present & ~p.shaped, F.lit(False))
    huge = F.coalesce(present & p.shaped & p.value.isNull(), F.lit(False))
    negative = F.coalesce(p.text.startswith("-"), F.lit(False))
    return ParsedNumber(F.when(~bad, p.value), bad, huge, negative)


def number_from(p: NumberParts) -> Cleaned:
    n = _number(p)
    return Cleaned(n.value, n.bad)


def parse_number(raw: Column) -> Cleaned:
    """Strip everything but digits, '.', '-' and backslash and read an exact decimal.

    ``'$1,234.50'`` gives 1234.50, ``'12,50'`` gives 1250 and ``'1e3'`` gives 13;
    ``'x'`` gives NULL; ``'1.2.3'``, ``'-'`` and ``'1-2'`` are bad.
    """
    return number_from(number_parts(strip_number(raw)))


class IdParts(NamedTuple):
    text: Column  # trimmed text
    shaped: Column  # optional sign and digits
    value: Column  # as int; NULL when it does not fit


def id_parts(trimmed: Column) -> IdParts:
    return IdParts(trimmed, trimmed.rlike(_INT_SHAPE), trimmed.try_cast("int"))


def id_from(p: IdParts) -> Cleaned:
    present = p.text.isNotNull() & (p.text != "")
    bad = F.coalesce(present & (~p.shaped | p.value.isNull()), F.lit(False))
    return Cleaned(F.when(present & ~bad, p.value), bad)


def clean_id(raw: Column) -> Cleaned:
    """Trimmed source id as a 32-bit integer; blank gives NULL, anything else not an integer is bad."""
    return id_from(id_parts(space_trim(raw)))


class DateParts(NamedTuple):
    raw: Column
    shaped: Column  # year, month and day can be read from the text
    parsed: Column  # the date they form; NULL when they form none


def date_parts(raw: Column) -> DateParts:
    iso = raw.rlike(_ISO_DATE)
    parsed = F.try_to_date(F.regexp_replace(raw, _DATE_SHAPE, "$1-$2-$3"), "yyyy-M-d")
    return DateParts(raw, iso | raw.rlike(_DATE_SHAPE), F.when(iso, raw.try_cast("date")).otherwise(parsed))


def date_from(p: DateParts) -> Cleaned:
    raw = p.raw
    missing = raw.isNull() | (raw == INVALID_DATE_TEXT)
    blank = space_trim(raw) == ""
    bad = F.coalesce(~missing & ~blank & (~p.shaped | p.parsed.isNull()), F.lit(False))
    clean = F.when(missing, F.lit(None).cast("date")).when(blank, blank_date()).when(~bad, p.parsed)
    return Cleaned(clean, bad)


def clean_sale_date(raw: Column) -> Cleaned:
    """Year-month-day text as a date; NULL and ``invalid_date`` are undated, blank is year 1."""
    return date_from(date_parts(raw))


def label_from(trimmed: Column, value: Column, missing_label: str, width: int) -> Cleaned:
    """``value`` (the trimmed label, possibly title-cased) or ``missing_label`` when blank; too long is bad."""
    clean = F.when(trimmed.isNull() | (trimmed == ""), F.lit(missing_label)).otherwise(value)
    bad = F.coalesce(F.length(clean) > width, F.lit(False))
    return Cleaned(F.when(~bad, clean), bad)


def clean_product(raw: Column) -> Cleaned:
    """Trimmed product name, case kept; NULL or blank gives ``Unknown``; over 255 characters is bad."""
    t = space_trim(raw)
    return label_from(t, t, UNKNOWN_PRODUCT, PRODUCT_WIDTH)


def clean_category(raw: Column) -> Cleaned:
    """Trimmed, title-cased category; NULL or blank gives ``Other``; over 100 characters is bad."""
    t = space_trim(raw)
    return label_from(t, title_case(t), OTHER_CATEGORY, CATEGORY_WIDTH)


def clean_region(raw: Column) -> Cleaned:
    """Trimmed, title-cased region; NULL or blank gives ``Unknown``; over 50 characters is bad."""
    t = space_trim(raw)
    return label_from(t, title_case(t), UNKNOWN_REGION, REGION_WIDTH)


def clean_email(raw: Column) -> Cleaned:
    """The email untouched when it has an '@' with a '.' after it, else NULL; over 255 characters is bad."""
    clean = F.when(raw.like("%@%.%"), raw)
    bad = F.coalesce(F.length(clean) > EMAIL_WIDTH, F.lit(False))
    return Cleaned(F.when(~bad, clean), bad)


def status_from(lowered: Column) -> Cleaned:
    clean = F.when(lowered.isin(*KEPT_STATUSES), lowered).otherwise(F.lit(UNKNOWN_STATUS))
    return Cleaned(clean, F.lit(False))


def clean_status(raw: Column) -> Cleaned:
    """Trimmed, lower-cased status if it is completed, pending or cancelled, else ``unknown``."""
    return status_from(F.lower(space_trim(raw)))


def quantity_from(p: NumberParts, low: int = 0, high: int = 10000) -> Cleaned:
    n = _number(p)
    in_range = F.coalesce(n.value.between(low, high), F.lit(False))
    clean = F.when(n.bad, F.lit(None).cast("int")).when(in_range, F.round(n.value, 0).cast("int")).otherwise(F.lit(0))
    return Cleaned(clean, n.bad)


def clean_quantity(raw: Column, low: int = 0, high: int = 10000) -> Cleaned:
    """Units as an integer: missing or outside ``[low, high]`` (before rounding) gives 0, else rounded half up."""
    return quantity_from(number_parts(strip_number(raw)), low, high)


def price_from(p: NumberParts, max_price: str = "99999999.99") -> Cleaned:
    n = _number(p)
    positive = F.coalesce(n.value > 0, F.lit(False))
    rounded = F.round(n.value, 2)
    overflow = (positive & (rounded > F.lit(max_price).cast(_NUMERIC))) | (n.huge & ~n.negative)
    bad = n.bad | overflow
    clean = (
        F.when(bad, F.lit(None).cast("decimal(10,2)"))
        .when(positive, rounded.cast("decimal(10,2)"))
        .otherwise(F.lit(0).cast("decimal(10,2)"))
    )
    return Cleaned(clean, bad)


def clean_price(raw: Column, max_price: str = "99999999.99") -> Cleaned:
    """Unit price as decimal(10,2): missing or not positive gives 0.00; a value that overflows is bad."""
    return price_from(number_parts(strip_number(raw)), max_price)


def discount_from(p: NumberParts, low: int = 0, high: int = 100) -> Cleaned:
    n = _number(p)
    in_range = F.coalesce(n.value.between(low, high), F.lit(False))
    clean = (
        F.when(n.bad, F.lit(None).cast("decimal(5,2)"))
        .when(in_range, F.round(n.value, 2).cast("decimal(5,2)"))
        .otherwise(F.lit(0).cast("decimal(5,2)"))
    )
    return Cleaned(clean, n.bad)


def clean_discount(raw: Column, low: int = 0, high: int = 100) -> Cleaned:
    """Discount percent as decimal(5,2): missing or outside ``[low, high]`` (before rounding) gives 0.00."""
    return discount_from(number_parts(strip_number(raw)), low, high)


def rating_from(p: NumberParts, low: int = 0, high: int = 5) -> Cleaned:
    n = _number(p)
    in_range = F.coalesce(n.value.between(low, high), F.lit(False))
    clean = F.when(~n.bad & in_range, F.round(n.value, 1).cast("decimal(3,1)"))
    return Cleaned(clean, n.bad)


def clean_rating(raw: Column, low: int = 0, high: int = 5) -> Cleaned:
    """Rating as decimal(3,1): missing or outside ``[low, high]`` (before rounding) gives NULL, not 0."""
    return rating_from(number_parts(strip_number(raw)), low, high)


# The rule for each raw column, in table order.
RULES = {
    "id": clean_id,
    "sale_date": clean_sale_date,
    "product_name": clean_product,
    "quantity": clean_quantity,
    "price": clean_price,
    "category": clean_category,
    "customer_email": clean_email,
    "region": clean_region,
    "discount_percent": clean_discount,
    "status": clean_status,
    "rating": clean_rating,
}

BAD_PREFIX = "_bad_"
_NUMBER_COLUMNS = ("quantity", "price", "discount_percent", "rating")
_NUMBER_FINISH = {"quantity": quantity_from, "price": price_from, "discount_percent": discount_from, "rating": rating_from}


def with_cleaned(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Clean all eleven columns, each expensive step once per row.

    The result holds the cleaned values under the raw column names, one
    ``_bad_<column>`` flag per column and ``_bad`` (any flag set).  With
    ``keep_raw`` the raw text is kept as ``_raw_<column>`` next to them, and
    any other input columns (such as ``batch_id`` and ``landed_at``) pass
    through unchanged.

    The rules run in three projections: strip and trim the text, parse the
    remainders (regular expressions, casts, title case), then combine the
    parts.  Each part is referenced several times by the next projection, so
    the optimizer keeps the projections apart instead of re-inlining the
    expensive expressions into every reference; ``_bad`` also reads the
    partition id, which keeps later filters from being pushed back into the
    parsing, so a filter on the cleaned values costs no second parse.
    """
    col = F.col
    others = [c for c in raw.columns if c not in RULES]
    stripped = raw.select(
        *[col(c).alias("_raw_" + c) for c in RULES],
        *[col(c) for c in others],
        space_trim(col("id")).alias("_t_id"),
        *[strip_number(col(c)).alias("_n_" + c) for c in _NUMBER_COLUMNS],
        space_trim(col("product_name")).alias("_t_product_name"),
        space_trim(col("category")).alias("_t_category"),
        space_trim(col("region")).alias("_t_region"),
        F.lower(space_trim(col("status"))).alias("_t_status"),
    )
    id_p = id_parts(col("_t_id"))
    date_p = date_parts(col("_raw_sale_date"))
    parsed = stripped.select(
        "*",
        id_p.shaped.alias("_s_id"),
        id_p.value.alias("_v_id"),
        date_p.shaped.alias("_s_sale_date"),
        date_p.parsed.alias("_v_sale_date"),
        *[number_parts(col("_n_" + c)).shaped.alias("_s_" + c) for c in _NUMBER_COLUMNS],
        *[number_parts(col("_n_" + c)).value.alias("_v_" + c) for c in _NUMBER_COLUMNS],
        title_case(col("_t_category")).alias("_title_category"),
        title_case(col("_t_region")).alias("_title_region"),
    )
    cleaned = {
        "id": id_from(IdParts(col("_t_id"), col("_s_id"), col("_v_id"))),
        "sale_date": date_from(DateParts(col("_raw_sale_date"), col("_s_sale_date"), col("_v_sale_date"))),
        "product_name": label_from(col("_t_product_name"), col("_t_product_name"), UNKNOWN_PRODUCT, PRODUCT_WIDTH),
        "category": label_from(col("_t_category"), col("_title_category"), OTHER_CATEGORY, CATEGORY_WIDTH),
        "customer_email": clean_email(col("_raw_customer_email")),
        "region": label_from(col("_t_region"), col("_title_region"), UNKNOWN_REGION, REGION_WIDTH),
        "status": status_from(col("_t_status")),
    }
    for c in _NUMBER_COLUMNS:
        cleaned[c] = _NUMBER_FINISH[c](NumberParts(col("_n_" + c), col("_s_" + c), col("_v_" + c)))
    cols = [cleaned[name].clean.alias(name) for name in RULES]
    cols += [cleaned[name].bad.alias(BAD_PREFIX + name) for name in RULES]
    any_bad = F.lit(False)
    for name in RULES:
        any_bad = any_bad | cleaned[name].bad
    # The always-false partition test makes this projection nondeterministic,
    # which Spark never pushes filters through.
    cols.append((any_bad | (F.spark_partition_id() < 0)).alias("_bad"))
    if keep_raw:
        cols += [col("_raw_" + name) for name in RULES]
    cols += [col(c) for c in others]
    return parsed.select(*cols)


def bad_columns(prefix: str = BAD_PREFIX) -> Column:
    """Names of the bad columns of a row of :func:`with_cleaned`, in table order."""
    return F.array_compact(F.array(*[F.when(F.col(prefix + name), F.lit(name)) for name in RULES]))

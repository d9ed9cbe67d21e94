"""Looking at the row before, and adding up, along time within a key, however many rows the key has.

A plain window puts all rows of a key into one task. Here the rows of a key are
split into blocks of time. Windows run inside the blocks, and one summary row per
block carries the last value, or the sum so far, into the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import heavy_keys


def _block(time: str, unit: str) -> Column:
    return F.date_trunc(unit, F.col(time))


def with_previous(rows: DataFrame, keys: list[str], time: str, value: Column, unit: str = "hour", name: str = "previous") -> DataFrame:
    """Add ``value`` of the row before, by ``time``, among the rows with equal ``keys``; NULL for the first.

    ``unit`` is the length of a block. Keys and times must not be NULL. Rows of a
    key with the same time follow each other in any order.
    """
    spot = rows.withColumn("_block", _block(time, unit)).withColumn("_value", F.struct(value.alias("v")))
    last = spot.groupBy(*keys, "_block").agg(F.max_by("_value", time).alias("_last"))
    earlier = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_block"))
    carried = last.select(*keys, "_block", earlier.alias("_carried"))
    inside = F.lag("_value").over(Window.partitionBy(*keys, "_block").orderBy(time))
    found = spot.join(carried, [*keys, "_block"]).select(*rows.columns, F.coalesce(inside, "_carried").alias(name))
    return found.withColumn(name, F.col(name)["v"])


def with_running_sum(rows: DataFrame, keys: list[str], time: str, amount: Column, unit: str = "hour", name: str = "so_far") -> DataFrame:
    """Add the sum of ``amount`` over the rows with equal ``keys`` up to and including this ``time``."""
    spot = rows.withColumn("_block", _block(time, unit)).withColumn("_amount", amount.cast("long"))
    sums = spot.groupBy(*keys, "_block").agg(F.sum("_amount").alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy(*keys).orderBy("_block")) - F.col("_sum")
    carried = sums.select(*keys, "_block", before.alias("_before"))
    inside = F.sum("_amount").over(Window.partitionBy(*keys, "_block").orderBy(time))
    return spot.join(carried, [*keys, "_block"]).select(*rows.columns, (F.col("_before") + inside).alias(name))


def event_sessions(events: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """(user_id, session_start, session_end, events) per session; a pause of ``idle_minutes`` ends it.

    Events without a user or time are left out; repeated rows count once.
    """
    rows = events.where("ts IS NOT NULL AND user_id IS NOT NULL").select("user_id", "ts", "event_id").distinct()
    after = with_previous(rows, ["user_id"], "ts", F.col("ts"))
    pause = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(idle_minutes))
    starts = F.col("previous").isNull() | (F.col("ts") >= F.col("previous") + pause)
    numbered = with_running_sum(after.withColumn("starts", starts.cast("int")), ["user_id"], "ts", F.col("starts"))
    sessions = numbered.groupBy("user_id", "so_far").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count_distinct("event_id").alias("events")
    )
    return sessions.drop("so_far")


def failure_periods(log: DataFrame) -> DataFrame:
    """(check_type, failing_from, failing_to, failed_results) for each time that a check kept failing.

    A period lasts from a failed result to the next passed one. Results of one
    check type at the same time are one result, failed if any of them is.
    """
    known = log.where("status IN ('passed', 'failed') AND execution_date IS NOT NULL AND check_type IS NOT NULL")
    failed = F.max(F.col("status") == "failed").alias("failed")
    results = known.groupBy("check_type", F.col("execution_date").alias("at")).agg(failed)
    after = with_previous(results, ["check_type"], "at", F.col("failed"), "month")
    ongoing = F.coalesce("previous", F.lit(False))
    edges = after.where(F.col("failed") | ongoing).withColumn("starts", (F.col("failed") & ~ongoing).cast("int"))
    numbered = with_running_sum(edges, ["check_type"], "at", F.col("starts"), "month")
    periods = numbered.groupBy("check_type", "so_far").agg(
        F.min(F.when(F.col("failed"), F.col("at"))).alias("failing_from"),
        F.min(F.when(~F.col("failed"), F.col("at"))).alias("failing_to"),
        F.count_if("failed").alias("failed_results"),
    )
    return periods.drop("so_far")


def rows_during(periods: DataFrame, start: str, end: str, rows: DataFrame, time: str, name: str) -> DataFrame:
    """Add how many ``rows`` have their ``time`` from ``start`` up to but not including ``end`` (NULL: without end).

    Nothing is compared with whole periods: the rows before each start and end are
    counted once along time, and their difference is the answer. Periods may overlap.
    """
    counted = rows.where(F.col(time).isNotNull()).groupBy(F.col(time).alias("at")).agg(F.count("*").alias("n"))
    marks = periods.select(F.explode(F.array(start, end)).alias("at")).where("at IS NOT NULL").distinct()
    points = counted.unionByName(marks.withColumn("n", F.lit(0).cast("long"))).groupBy("at").agg(F.sum("n").alias("n"))
    before = with_running_sum(points, [], "at", F.col("n")).join(marks, "at").select("at", (F.col("so_far") - F.col("n")).alias("before"))
    before = before.checkpoint()
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    at_start = before.select(F.col("at").alias(start), F.col("before").alias("_from"))
    at_end = before.select(F.col("at").alias(end), F.col("before").alias("_to"))
    found = periods.join(at_start, start).join(at_end, end, "left").join(F.broadcast(total))
    return found.select(*periods.columns, (F.coalesce("_to", "total") - F.col("_from")).alias(name))


def versions(rows: DataFrame, key: str, time: str, columns: list[str], keys: DataFrame | None = None) -> DataFrame:
    """(key, version, valid_from, valid_to, *columns): the periods in which each key's values stayed the same.

    Rows with a NULL key or time are left out. Of different values at the same time the
    greatest counts: columns compared in order, NULL lowest. valid_to is NULL for the last.

    The rows are shuffled once, by key. Only the few keys that are too heavy for one task
    are split into blocks of time. ``keys`` may pass the keys of all rows, if they are
    cheaper to read alone, to look for those.
    """
    known = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    heavy = heavy_keys((known if keys is None else keys).select(key))
    if not heavy:
        return _versions_by_key(known, key, time, columns)
    is_heavy = F.col(key).isin(*heavy)
    usual = _versions_by_key(known.where(~is_heavy), key, time, columns)
    return usual.unionByName(_versions_by_block(known.where(is_heavy), key, time, columns))


def _versions_by_key(known: DataFrame, key: str, time: str, columns: list[str]) -> DataFrame:
    single = known.repartition(key).groupBy(key, time).agg(F.max(F.struct(*columns)).alias("held"))
    along = Window.partitionBy(key).orderBy(time)
    after = single.withColumn("previous", F.lag(F.struct("held")).over(along))
    changed = after.where(F.col("previous").isNull() | ~F.col("held").eqNullSafe(F.col("previous.held")))
    version, following = F.row_number().over(along), F.lead(time).over(along)
    return changed.select(key, version.alias("version"), F.col(time).alias("valid_from"), following.alias("valid_to"), "held.*")


def _versions_by_block(known: DataFrame, key: str, time: str, columns: list[str]) -> DataFrame:
    single = known.groupBy(key, time).agg(F.max(F.struct(*columns)).alias("held"))
    after = with_previous(single, [key], time, F.col("held"), "month")
    changed = after.where(~F.col("held").eqNullSafe(F.col("previous"))).drop("previous")
    numbered = with_running_sum(changed, [key], time, F.lit(1), "month", "version").checkpoint()
    following = numbered.select(key, (F.col("version") - 1).alias("version"), F.col(time).alias("valid_to"))
    periods = numbered.join(following, [key, "version"], "left")
    return periods.select(key, F.col("version").cast("int").alias("version"), F.col(time).alias("valid_from"), "valid_to", "held.*")


def price_before_sale(mart: DataFrame, prices: DataFrame, no_product: str) -> DataFrame:
    """Each mart sale with the last price of its product that landed before the day of the sale.

    ``prices`` holds product_name, price and landed_at. A sale's day decides, so one
    price per product and day is enough: the last one landed. These few rows are
    searched once for every product and day with a sale, then joined to the sales. A
    product with a third of all rows takes no more than one row per day in any window.
    """
    latest = F.max(F.struct("landed_at", "price")).alias("last")
    offered = prices.where((F.col("price") > 0) & (F.col("product_name") != no_product) & F.col("landed_at").isNotNull())
    daily = offered.groupBy("product_name", F.date_add(F.to_date("landed_at"), 1).alias("day")).agg(latest)
    wanted = mart.where("sale_date IS NOT NULL").select("product_name", F.col("sale_date").alias("day")).distinct()
    days = daily.unionByName(wanted, allowMissingColumns=True).groupBy("product_name", "day").agg(F.max("last").alias("last"))
    until = F.last("last", ignorenulls=True).over(Window.partitionBy("product_name").orderBy("day"))
    found = days.withColumn("last", until).where("last IS NOT NULL").withColumnRenamed("day", "sale_date")
    return mart.join(found, ["product_name", "sale_date"], "left").select(
        "id", "sale_date", "product_name", mart["price"], F.col("last.price").alias("price_before"), F.col("last.landed_at").alias("landed_before")
    )

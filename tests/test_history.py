"""Runs along time, matching and kept summaries, on small invented rows and against plain counts."""

import datetime as dt
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from martwright.operators import runs
from martwright.plans import jobs, queries

T0 = dt.datetime(2026, 1, 1)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, last = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(last[j + 1] + 1, row[j] + 1, last[j] + (x != y)))
    return row[-1]


def test_sessions_carry_over_blocks_and_end_after_the_pause(spark):
    minutes = [0, 29, 58, 87, 117, 200, 200, 1439, 1460]  # 87 to 117 is exactly 30 minutes
    rows = [(1, i, at(m)) for i, m in enumerate(minutes)] + [(1, 0, at(0)), (2, 50, at(5)), (None, 51, at(5)), (2, 52, None)]
    events = spark.createDataFrame(rows, "user_id long, event_id long, ts timestamp_ntz")
    found = sorted(map(tuple, runs.event_sessions(events).collect()))
    assert found == [(1, at(0), at(87), 4), (1, at(117), at(117), 1), (1, at(200), at(200), 2), (1, at(1439), at(1460), 2), (2, at(5), at(5), 1)]
    assert runs.event_sessions(events.limit(0)).collect() == []


def test_rows_count_in_every_overlapping_period(spark):
    log = spark.createDataFrame(
        [("a", at(0), "failed"), ("a", at(60), "failed"), ("a", at(90), "passed"), ("a", at(90_000), "failed"), ("b", at(30), "failed"), ("b", at(30), "passed"), ("b", at(95_000), "passed"), ("c", at(1), "passed"), ("c", None, "failed"), ("c", at(2), "error")],
        "check_type string, execution_date timestamp_ntz, status string")
    rows = spark.createDataFrame([(at(m),) for m in (0, 0, 30, 89, 90, 91, 90_000, 99_000)], "landed_at timestamp_ntz")
    found = runs.rows_during(runs.failure_periods(log), "failing_from", "failing_to", rows, "landed_at", "n")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("a", at(0), at(90), 2, 4), ("a", at(90_000), None, 1, 2), ("b", at(30), at(95_000), 1, 5)], key=str)
    assert runs.rows_during(runs.failure_periods(log), "failing_from", "failing_to", rows.limit(0), "landed_at", "n").agg(F.sum("n")).first()[0] == 0


def test_versions_fold_repeats_and_return_after_a_change(spark):
    rows = [(1, at(0), "x", None), (1, at(5), "x", None), (1, at(70_000), "y", 1), (1, at(70_000), None, 9), (1, at(140_000), "x", None), (2, at(1), "z", 0), (None, at(1), "z", 0)]
    found = runs.versions(spark.createDataFrame(rows, "id int, at timestamp_ntz, name string, n int"), "id", "at", ["name", "n"])
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, at(0), at(70_000), "x", None), (1, 2, at(70_000), at(140_000), "y", 1), (1, 3, at(140_000), None, "x", None), (2, 1, at(1), None, "z", 0)]


def test_versions_of_heavy_keys_equal_those_of_others(spark):
    held = F.when(F.col("n") % 5 < 3, "x").otherwise(F.col("n").cast("string"))
    # Three thousand rows of each of two keys, five hours apart, and one row of each of many keys.
    long = spark.range(6000).select((F.col("id") % 2).cast("int").alias("id"), F.expr("id div 2").alias("n"))
    short = spark.range(10, 3000).select(F.col("id").cast("int"), F.lit(0).cast("long").alias("n"))
    at_hour = F.lit(T0).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), (F.col("n") * 5).cast("int"))
    rows = long.unionByName(short).select("id", at_hour.alias("at"), held.alias("name"), F.lit(None).cast("int").alias("other"))
    assert set(runs.heavy_keys(rows.select("id"))) == {0, 1}
    by_key = Counter(map(tuple, runs._versions_by_key(rows, "id", "at", ["name", "other"]).collect()))
    assert Counter(map(tuple, runs.versions(rows, "id", "at", ["name", "other"]).collect())) == by_key
    assert len(by_key) == 2 * 3 * 600 + 2990


def test_versions_shuffle_rows_once(spark):
    rows = spark.range(1000).select("id", F.lit(T0).cast("timestamp_ntz").alias("at"), F.lit("x").alias("name"))
    found = runs.versions(rows, "id", "at", ["name"])
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_nightly_load_quarantines_with_landing_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    wh = queries.seeded_warehouse(spark, folder)
    jobs.nightly_load(wh, queries.landing(spark, folder), queries.LOAD_AS_OF, until="structured")
    assert wh.raw().columns == list(queries.C.RULES)
    quarantine = wh.quarantine()
    assert quarantine.count() > 0 and quarantine.where("batch_id IS NULL OR landed_at IS NULL").count() == 0

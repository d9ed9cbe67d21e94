"""Surrogate keys and lookup joins: dense unique ids, row counts kept, skewed labels handled."""

from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join
from martwright.operators.keys import number_rows


def test_ids_are_dense_and_unique_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).where((F.col("id") % 3) != 0).withColumnRenamed("id", "v")
    numbered = number_rows(df, 41)
    ids = [r["id"] for r in numbered.rows.collect()]
    assert numbered.count == len(ids) == 666
    assert sorted(ids) == list(range(42, 42 + 666))
    assert numbered.last_id == 41 + 666


def test_ids_do_not_depend_on_partitioning(spark):
    for parts in (1, 3, 16):
        df = spark.range(0, 100, numPartitions=parts).repartition(parts)
        ids = sorted(r["id"] for r in number_rows(df.withColumnRenamed("id", "v"), 0).rows.collect())
        assert ids == list(range(1, 101))


def test_ordered_ids_follow_key_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("a2",)], "name string").repartition(3)
    rows = number_rows(df, 10, order_by=["name"]).rows.collect()
    assert sorted((r["name"], r["id"]) for r in rows) == [("a", 11), ("a2", 12), ("b", 13), ("c", 14)]


def test_empty_input_numbers_nothing(spark):
    df = spark.range(0).withColumnRenamed("id", "v")
    numbered = number_rows(df, 5)
    assert numbered.count == 0 and numbered.last_id == 5 and numbered.rows.count() == 0


def test_lookup_join_shuffled_path_with_hot_and_null_labels(spark):
    # A hot label holding a third of the rows, NULL labels and labels with no member.
    rows = [("hot",)] * 400 + [(None,)] * 100 + [(f"k{i % 50}",) for i in range(600)] + [("nobody",)] * 10
    big = spark.createDataFrame(rows, "label string").repartition(8)
    dim = spark.createDataFrame([(i + 1, f"k{i}") for i in range(50)] + [(99, "hot")], "id long, name string")
    broadcast = lookup_join(big, dim, "label", "name", "label_id")
    shuffled = lookup_join(big, dim, "label", "name", "label_id", max_broadcast_bytes=0)
    a = sorted((r["label"] or "", r["label_id"] or 0) for r in broadcast.collect())
    b = sorted((r["label"] or "", r["label_id"] or 0) for r in shuffled.collect())
    assert a == b
    assert len(b) == len(rows)
    assert sum(1 for lab, i in b if lab == "hot" and i == 99) == 400
    assert sum(1 for lab, i in b if lab == "nobody" and i == 0) == 10


def test_lookup_join_resolves_a_repeated_key_to_its_smallest_id(spark):
    rows = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, None), (4, "z"), (5, "a")], "n int, label string"
    )
    dim = spark.createDataFrame([(7, "a"), (3, "a"), (9, "b"), (4, None)], "id bigint, name string")
    for bound in (0, 1 << 20):  # the shuffled and the broadcast path
        got = sorted(tuple(r) for r in lookup_join(rows, dim, "label", "name", "k", max_broadcast_bytes=bound).collect())
        assert got == [(1, "a", 3), (2, "b", 9), (3, None, None), (4, "z", None), (5, "a", 3)], bound


def test_large_dimensions_are_joined_over_one_scan(spark, tmp_path):
    spark.range(3000).selectExpr("IF(id % 3 = 0, 'hot', 'k' || id % 90) AS a", "IF(id % 4 = 0, NULL, 'k' || id % 7) AS b").write.parquet(f"{tmp_path}/rows")
    dim = spark.range(60).selectExpr("id", "IF(id = 50, 'hot', 'k' || id) AS name")
    rows = spark.read.parquet(f"{tmp_path}/rows")

    def joined(bound):
        return lookup_join(lookup_join(rows, dim, "a", "name", "a_id", bound), dim, "b", "name", "b_id", bound)

    assert sorted(map(str, joined(0).collect())) == sorted(map(str, joined(1 << 20).collect()))
    assert joined(0)._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1

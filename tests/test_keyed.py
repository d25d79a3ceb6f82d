from pyspark.sql import Window
from pyspark.sql import functions as F

from parkwatch.operators.keyed import last_per_key, with_previous


def test_previous_across_spans_equals_plain_lag(spark):
    # One hot key spread over many spans, plus small keys.
    rows = [("hot", i, f"v{i}") for i in range(0, 200, 3)] + [(f"k{i % 7}", i, f"w{i}") for i in range(50)]
    df = spark.createDataFrame(rows, "key string, seq long, v string")
    got = sorted(map(tuple, with_previous(df, "key", "seq", "v", "prev", span=8).collect()))
    want = df.withColumn("prev", F.lag("v").over(Window.partitionBy("key").orderBy("seq")))
    assert got == sorted(map(tuple, want.collect()))


def test_last_per_key_ignores_duplicates_and_partitioning(spark):
    rows = [("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z"), ("a", 2, "w")]
    df = spark.createDataFrame(rows, "key string, seq long, v string")
    doubled = df.unionByName(df).repartition(7)
    got = sorted(map(tuple, last_per_key(doubled, ["key"], ["seq"]).collect()))
    assert got == [("a", 3, "y"), ("b", 2, "z")]


def test_global_position_matches_a_sorted_list(spark):
    from parkwatch.operators.keyed import with_global_position

    rows = [(f"k{i:03d}", (i * 7) % 13) for i in range(200)]
    df = spark.createDataFrame(rows, "key string, n long").repartition(5)
    got = {r.key: r.pos for r in with_global_position(df, ["n", "key"]).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    assert got == {k: i + 1 for i, (k, _) in enumerate(ordered)}


def test_join_small_gives_the_same_rows_above_and_below_the_bound(spark):
    from parkwatch.operators.joins import join_small

    big = spark.createDataFrame([(i % 7, i) for i in range(100)], "k long, v long")
    small = spark.createDataFrame([(k, f"name{k}") for k in range(5)], "k long, name string")
    broadcast = join_small(big, small, "k", "left", max_rows=10)
    shuffled = join_small(big, small, "k", "left", max_rows=2)
    assert "Broadcast" in broadcast._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, broadcast.collect())) == sorted(map(tuple, shuffled.collect()))
    assert shuffled.count() == 100

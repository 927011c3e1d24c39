"""Row numbers over parts."""

from collections import Counter

from pyspark.sql import functions as F

from safeplay.operators.numbering import numbered


def test_numbers_follow_the_order_without_gaps(spark):
    rows = [(n * 7919 % 500, None if n % 50 == 0 else str(n % 9)) for n in range(2000)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(7)
    got = sorted(numbered(df, [F.col("b").desc_nulls_first(), "a"], "line").collect(), key=lambda r: r.line)
    assert [r.line for r in got] == list(range(2000))
    key = lambda r: (r.b is not None, -int(r.b or 0), r.a)
    assert [key(r) for r in got] == sorted(map(key, got))
    assert Counter((r.a, r.b) for r in got) == Counter(rows)


def test_a_value_that_all_rows_share_is_dealt_out(spark):
    df = spark.range(5000).select(F.lit("same").alias("a"))
    got = numbered(df, ["a"], "line")
    assert sorted(r.line for r in got.collect()) == list(range(5000))


def test_no_rows(spark):
    assert numbered(spark.range(0), ["id"], "line").count() == 0

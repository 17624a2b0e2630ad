"""Parallel numbering, ranking, next values and order statistics equal the
single-window versions, whatever the partitioning."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators.ordering import next_value, row_numbers, running_sum, values_at_ranks


def _frame(spark, rows, parts):
    return spark.createDataFrame(rows, "g string, v double, id long").repartition(parts)


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1.0, 2.0, 2.0, 5.0, 9.0]),
              st.integers(0, 10**6)),
    min_size=0, max_size=40, unique_by=lambda r: r[2])


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_row_numbers_equal_row_number_window(spark, rows, parts):
    df = _frame(spark, rows, parts)
    got = {r.id: r.n for r in row_numbers(df, [F.desc("v"), "id"], "n", partition_by=["g"]).collect()}
    w = Window.partitionBy("g").orderBy(F.desc("v"), "id")
    want = {r.id: r.n for r in df.withColumn("n", F.row_number().over(w)).collect()}
    assert got == want


@settings(max_examples=6, deadline=None)
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_running_sum_and_next_value(spark, rows, parts):
    df = _frame(spark, rows, parts)
    got = {r.id: r.s for r in running_sum(df, ["v", "id"], "v", "s").collect()}
    w = Window.orderBy("v", "id")
    want = {r.id: r.s for r in df.withColumn("s", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))).collect()}
    assert got == want
    got = {r.id: r.nx for r in next_value(df, ["v", "id"], "id", "nx").collect()}
    want = {r.id: r.nx for r in df.withColumn("nx", F.lead("id").over(w)).collect()}
    assert got == want


def test_values_at_ranks(spark):
    vals = [float(x) for x in range(1, 101)]
    random.Random(3).shuffle(vals)
    df = spark.createDataFrame([("m", v) for v in vals] + [("m", None), ("n", 4.0)], "g string, v double")
    ranks = spark.createDataFrame([("m", 1), ("m", 25), ("m", 100), ("n", 1), ("n", 2)], "g string, k long")
    got = {(r.g, r.k): r.x for r in values_at_ranks(df, "g", "v", ranks, "k", "x").collect()}
    assert got == {("m", 1): 1.0, ("m", 25): 25.0, ("m", 100): 100.0, ("n", 1): 4.0}

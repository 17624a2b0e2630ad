"""Remote lookups against made-up services."""

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import functions as F

from marquee.operators.enrich import resolve_keys


def test_keys_are_asked_in_several_tasks(spark):
    def resolver(keys):
        return pd.DataFrame({"title": keys, "task": TaskContext.get().partitionId()})

    titles = spark.range(2000).select(F.col("id").cast("string").alias("title"))
    schema = spark.createDataFrame([], "title string, task int").schema
    tasks = resolve_keys(titles, "title", resolver, schema).groupBy("task").count().collect()
    assert len(tasks) > 1 and sum(t["count"] for t in tasks) == 2000

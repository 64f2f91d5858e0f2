"""The order in which training passes are fitted, saved and ended, and the features of encoded comments."""

import threading

import numpy as np
from pyspark.sql import functions as F
from ferrule.operators import vocab as V
from ferrule.plans import tabular


def test_log_odds_are_summarised_without_a_shuffle(spark):
    odds = {(i, f): (i - 2) * 1.5 + f for i in range(5) for f in range(2)}
    table = spark.createDataFrame([(i, f, x) for (i, f), x in odds.items()], "token_id int, fold int, log_odds double")
    docs = [(1, [0, 3, 3, 5], 3, 0), (2, [5, 5, 5, 5], 0, 1), (3, [4, 1, 0, 2], 4, 1), (4, [0, 5, 5, 5], 1, 1)]  # 5 is padding
    encoded = spark.createDataFrame(docs, "id long, token_ids array<int>, length int, fold int")
    found = V.with_log_odds_summaries(encoded, table, F.col("fold"))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    got = {r.id: r.odds for r in found.collect()}
    for i, ids, n, fold in docs:
        x = [odds[t, fold] for t in ids[:n]]
        assert np.allclose(got[i], [sum(x), np.mean(x), max(x), min(x)] if n else [0.0] * 4)


def test_rows_of_a_fit_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(tabular, "ROWS_PER_TASK", 100)
    rows = spark.range(0, 3000, numPartitions=1).withColumnRenamed("id", "row_id")
    sizes = tabular.spread_rows(rows, "row_id", 3000).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 31 and sum(r["count"] for r in sizes) == 3000 and max(r["count"] for r in sizes) < 200

"""Text queries do their costly work once for each text or word."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tessera.functions import camel
from tessera.plans import jobs
from tessera.sources.tables import TEXTS


def _texts(spark, folder, texts, days=1):
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(n, "s", "code", "en", text, at, at + dt.timedelta(days=day)) for day in range(days) for n, text in enumerate(texts)]
    spark.createDataFrame(rows, TEXTS).write.parquet(f"{folder}/texts.parquet")


def test_split_spans_keeps_ordinals_of_empty_tokens(spark):
    spans = "array(struct(0 as begin, 2 as end, 'aB1' as result), struct(4 as begin, 3 as end, '' as result), struct(5 as begin, 6 as end, 'éX' as result))"
    df = spark.range(2).withColumn("spans", F.expr(f"if(id = 0, {spans}, slice({spans}, 1, 0))"))
    rows = df.orderBy("id").select(camel.split_spans(F.col("spans"))).collect()
    assert [tuple(p) for p in rows[0][0]] == [("a", 0, 0, 0), ("B", 1, 1, 0), ("1", 2, 2, 0), ("éX", 5, 6, 2)]
    assert rows[1][0] == []


def test_texts_that_arrive_again_do_not_move_all_pieces(spark, scratch_dir):
    _texts(spark, scratch_dir, ["oneTwo", "three"], days=2)
    merged = jobs.subtoken_table_incremental_job(spark, scratch_dir, f"{scratch_dir}/store")
    plan = merged._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(row["piece"] for row in merged.collect()) == ["Two", "one", "three"]

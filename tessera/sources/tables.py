"""Declared schemas and readers for the input tables.

Every reader passes an explicit schema, so no job depends on schema inference
and a drifted file fails at read time.  Tables carry redelivered copies: rows
sharing a key are exact copies, and ``distinct_by`` keeps one.  The result is
hash-partitioned by the key, which later per-key work reuses without
another exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions.annotations import ANNOTATIONS

TEXTS = T.StructType(
    [
        T.StructField("text_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

TOKEN_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("tokens", ANNOTATIONS),
    ]
)

WORD_VECS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("enc_a", ANNOTATIONS),
        T.StructField("enc_b", ANNOTATIONS),
        T.StructField("enc_c", ANNOTATIONS),
    ]
)

SENTENCE_VECS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("sent_small", ANNOTATIONS),
        T.StructField("sent_large", ANNOTATIONS),
    ]
)

TEXT_FEED = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("text_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

STAGE_CONFIGS = T.StructType(
    [
        T.StructField("config_id", T.IntegerType()),
        T.StructField("stage", T.StringType()),
        T.StructField("input_cols", T.ArrayType(T.StringType())),
        T.StructField("output_col", T.StringType()),
        T.StructField("punctuations", T.ArrayType(T.StringType())),
        T.StructField("exceptions", T.ArrayType(T.StringType())),
        T.StructField("added_exceptions", T.ArrayType(T.StringType())),
        T.StructField("disable_numbers", T.BooleanType()),
        T.StructField("aggregator", T.StringType()),
    ]
)

SCHEMAS = {
    "texts": TEXTS,
    "token_docs": TOKEN_DOCS,
    "word_vecs": WORD_VECS,
    "sentence_vecs": SENTENCE_VECS,
    "text_feed": TEXT_FEED,
    "stage_configs": STAGE_CONFIGS,
}

KEYS = {
    "texts": "text_id",
    "token_docs": "doc_id",
    "word_vecs": "doc_id",
    "sentence_vecs": "doc_id",
    "text_feed": "delivery_id",
    "stage_configs": "config_id",
}


def table_path(root: str, name: str) -> str:
    """Location of a table under an input folder (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


#: Rows that go to Python at a time.  Texts are long: Spark's default of 10,000
#: rows makes batches of tens of megabytes, held several times over in each task.
BATCH_ROWS = 1000
#: Bytes that go to Python at a time, so that batches of very long texts are short.
BATCH_BYTES = 2 << 20


def text_batches(spark: SparkSession) -> None:
    """Make the session send texts to Python in small batches, unless it has smaller ones."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if not 0 < int(spark.conf.get(setting).rstrip("b")) <= BATCH_BYTES:
        spark.conf.set(setting, BATCH_BYTES)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    text_batches(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """One row per key; rows sharing the key are exact copies.

    The rows are hash-partitioned by the key into
    ``spark.sql.shuffle.partitions`` parts first.  The deduplication then
    needs no further exchange, and because the partition count is explicit,
    adaptive execution keeps it: the per-row work that follows (span finding,
    encoders) runs in that many tasks even when the table is small in bytes
    but costly to process.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, key).dropDuplicates([key])


def read_distinct(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a table, keep only ``columns`` (key included), one row per key.

    Projecting before the dedup keeps the shuffle to the columns the job needs.
    """
    df = read_table(spark, root, name)
    key = KEYS[name]
    if columns is not None:
        cols = [key] + [c for c in columns if c != key]
        df = df.select(*cols)
    return distinct_by(df, key)

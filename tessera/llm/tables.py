"""Reading the corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.output import job_folder, write_table
from ..sources.tables import text_batches

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    text_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the shared work folder and go on from the copy.

    Later steps then restart from these files, not from the beginning, when
    executors are lost.
    """
    text_batches(df.sparkSession)
    return write_table(df, job_folder(df.sparkSession, job))


def in_part(doc_id, parts: int, part: int):
    """Whether a document falls into one of ``parts`` folds, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part


def bound(value: Column, use) -> Column:
    """Apply ``use`` to a value that is computed once."""
    return F.transform(F.array(value), use)[0]

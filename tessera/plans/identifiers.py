"""Identifiers across the corpus: a search index of their pieces, and their spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import camel
from ..sources.tables import read_distinct, read_table
from .output import job_folder, write_table
from .texts import first_flags, identifier_pieces

# Runs of these characters are identifiers if they hold a letter.
IDENTIFIER_RUN = "[A-Za-z0-9_]+"


def first_deliveries(feed: DataFrame) -> DataFrame:
    """``text_id, text`` of the earliest delivery of each text, ties by the lowest delivery."""
    order = F.struct("delivered_at", "delivery_id")
    return feed.groupBy("text_id").agg(F.min_by("text", order).alias("text"))


def text_index(texts: DataFrame) -> DataFrame:
    """``term, text_id, n, offsets``: where each lower-cased piece stands in each text.

    A row holds the offsets of one text only, so a term in a third of all texts
    makes many small rows and no large one.
    """
    pieces = identifier_pieces(texts).select(F.lower("piece").alias("term"), "text_id", "begin_pos")
    found = pieces.groupBy("term", "text_id").agg(F.array_sort(F.collect_list("begin_pos")).alias("offsets"))
    return found.select("term", "text_id", F.size("offsets").alias("n"), "offsets")


def subtoken_text_index(spark: SparkSession, root: str) -> DataFrame:
    """The index over the first delivery of every text, written in order of terms.

    Files hold ranges of ``(term, text_id)``, so a filter on a term reads the few
    files and row groups whose range holds it, and a frequent term spans files.
    """
    index = text_index(first_deliveries(read_table(spark, root, "text_feed")))
    ordered = index.repartitionByRange("term", "text_id").sortWithinPartitions("term", "text_id")
    return write_table(ordered, job_folder(spark, "subtoken_text_index"))


def _name(spelling: Column) -> Column:
    """Lower-cased pieces of an identifier, cut at underscores and inside camel case."""
    parts = F.filter(F.split(spelling, "_"), lambda p: p != "")
    return F.transform(F.flatten(F.transform(parts, lambda p: camel.split_text(p))), F.lower)


def spellings(texts: DataFrame) -> DataFrame:
    """``name, spelling, occurrences, texts`` of identifiers written in several styles.

    Occurrences are added up before the shuffle, and names are made once for
    each spelling rather than for each occurrence.
    """
    runs = F.regexp_extract_all("text", F.lit(IDENTIFIER_RUN), F.lit(0))
    found = F.filter(runs, lambda run: run.rlike("[A-Za-z]"))
    flagged = texts.where("text is not null").select(F.explode(first_flags(found)).alias("f"))
    counted = flagged.groupBy(F.col("f.piece").alias("spelling")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum("f.first").cast("long").alias("texts")
    )
    named = counted.withColumn("pieces", _name(F.col("spelling"))).where(F.size("pieces") >= 2)
    named = named.select(F.array_join("pieces", " ").alias("name"), "spelling", "occurrences", "texts")
    styles = F.count(F.lit(1)).over(Window.partitionBy("name"))
    return named.withColumn("styles", styles).where("styles >= 2").drop("styles")


def identifier_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers of the corpus that stand in more than one spelling."""
    return spellings(read_distinct(spark, root, "texts", ["text"]))

"""Saved stage settings: validation and application.

The rules are expressions over the settings table, so a table of any size is
checked where it lies.  The valid settings of one kind of stage are parameters
of the query that applies them: each becomes a stage, and applying them is one
pass over the data.  Each row computes the result of every setting in one
projection and ``inline`` spreads them out, without a join or a repeated scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import annotations as A
from ..functions import camel, punctuation
from ..functions import vectors as V
from ..operators import CamelCaseTokenizer, PunctuationCleaner, SentenceEmbeddingsAggregator, WordEmbeddingsAggregator
from ..sources.tables import read_table
from .tokens import token_docs
from .vectors import sentence_vecs, word_vecs

STAGES = ("punctuation_cleaner", "camel_case", "word_aggregator", "sentence_aggregator")
AGGREGATORS = STAGES[2:]


@dataclass
class Setting:
    config_id: int
    stage: object


def _bad_marks(name: str) -> Column:
    """The failed rule if an entry is neither one character nor a backslash pair."""

    def fits(m: Column) -> Column:
        return F.coalesce((F.length(m) == 1) | ((F.length(m) == 2) & m.startswith("\\")), F.lit(False))

    bad = F.exists(name, lambda m: ~fits(m))
    return F.when((F.col("stage") == "punctuation_cleaner") & bad, F.lit(f"an entry of {name} is no punctuation mark"))


def failed_rule() -> Column:
    """The first rule that a row of the settings table breaks; null if it is valid."""
    mode = F.lower(punctuation.trimmed(F.col("aggregator")))
    return F.coalesce(
        F.when(F.coalesce(F.size("input_cols"), F.lit(0)) <= 0, F.lit("input_cols is empty")),
        F.when(~F.coalesce(F.col("stage").isin(*STAGES), F.lit(False)), F.lit("stage is unknown")),
        _bad_marks("punctuations"),
        _bad_marks("exceptions"),
        _bad_marks("added_exceptions"),
        F.when(F.col("stage").isin(*AGGREGATORS) & ~mode.isin(*V.MODES), F.lit("aggregator is unknown")),
    )


def build_stage(row) -> object:
    """The configured stage of a valid settings row."""
    cols = list(row["input_cols"])
    stage = row["stage"]
    if stage == "punctuation_cleaner":
        s = PunctuationCleaner(inputCols=cols, outputCol=row["output_col"])
        if row["punctuations"] is not None:
            s.setPunctuations(list(row["punctuations"]))
        if row["exceptions"] is not None:
            s.setExceptions(list(row["exceptions"]))
        if row["added_exceptions"] is not None:
            s.addExceptions(list(row["added_exceptions"]))
        return s
    if stage == "camel_case":
        s = CamelCaseTokenizer(inputCols=cols, outputCol=row["output_col"])
        s.setDisableNumbers(bool(row["disable_numbers"]) if row["disable_numbers"] is not None else False)
        return s
    cls = WordEmbeddingsAggregator if stage == "word_aggregator" else SentenceEmbeddingsAggregator
    s = cls(inputCols=cols, outputCol=row["output_col"])
    if row["aggregator"] is not None:
        s.setAggregator(row["aggregator"])
    return s


def load_settings(spark: SparkSession, root: str, stage: str) -> list[Setting]:
    """The valid saved settings of one kind of stage, as stages."""
    rows = read_table(spark, root, "stage_configs").where((F.col("stage") == stage) & failed_rule().isNull())
    return [Setting(row["config_id"], build_stage(row)) for row in rows.orderBy("config_id").collect()]


def validate_stage_configs(spark: SparkSession, root: str) -> DataFrame:
    """Each saved setting marked valid or not, with the first failed rule."""
    checked = read_table(spark, root, "stage_configs").withColumn("reason", failed_rule())
    return checked.select("config_id", "stage", F.col("reason").isNull().alias("valid"), "reason")


def cleaner_configs_apply(spark: SparkSession, root: str) -> DataFrame:
    """Kept and dropped annotation counts per valid cleaner setting and document."""
    settings = load_settings(spark, root, "punctuation_cleaner")
    docs = token_docs(spark, root)
    if not settings:
        return spark.createDataFrame([], "config_id int, doc_id bigint, kept int, dropped int")
    total = F.size(A.or_empty(F.col("tokens")))
    per_setting = F.array(
        *[
            F.struct(
                F.lit(s.config_id).alias("config_id"),
                punctuation.kept_count(F.col("tokens"), s.stage.effectiveMarks()).alias("kept"),
            )
            for s in settings
        ]
    )
    staged = docs.select("doc_id", total.alias("total"), F.inline(per_setting))
    return staged.select(
        "config_id", "doc_id", F.col("kept").cast("int").alias("kept"), (F.col("total") - F.col("kept")).cast("int").alias("dropped")
    )


def camel_configs_apply(spark: SparkSession, root: str) -> DataFrame:
    """Piece counts per valid camel-case setting and document."""
    settings = load_settings(spark, root, "camel_case")
    docs = token_docs(spark, root)
    if not settings:
        return spark.createDataFrame([], "config_id int, doc_id bigint, pieces int")
    per_setting = F.array(
        *[
            F.struct(
                F.lit(s.config_id).alias("config_id"),
                F.size(camel.split_tokens(F.col("tokens"), s.stage.getDisableNumbers())).alias("pieces"),
            )
            for s in settings
        ]
    )
    staged = docs.select("doc_id", F.inline(per_setting))
    return staged.select("config_id", "doc_id", F.col("pieces").cast("int").alias("pieces"))


def _apply_aggregators(df: DataFrame, settings, expected_type) -> DataFrame:
    names = []
    for s in settings:
        name = f"__combined_{s.config_id}"
        df = V.with_combined(df, s.stage.getInputCols(), expected_type, s.stage.getAggregator(), name)
        names.append((s.config_id, name))
    per_setting = F.array(
        *[F.struct(F.lit(cid).alias("config_id"), F.col(name)["vector"].alias("vectors")) for cid, name in names]
    )
    staged = df.select("doc_id", F.inline(per_setting)).where(F.col("vectors").isNotNull())
    exploded = staged.select("config_id", "doc_id", F.posexplode("vectors").alias("pos", "vector"))
    return exploded.select("config_id", "doc_id", F.col("pos").cast("int").alias("pos"), "vector")


def aggregator_configs_apply(spark: SparkSession, root: str) -> DataFrame:
    """Combined vectors per valid aggregator setting, document and position."""
    parts = []
    word = load_settings(spark, root, "word_aggregator")
    if word:
        parts.append(_apply_aggregators(word_vecs(spark, root), word, A.WORD_EMBEDDINGS))
    sent = load_settings(spark, root, "sentence_aggregator")
    if sent:
        parts.append(_apply_aggregators(sentence_vecs(spark, root), sent, A.SENTENCE_EMBEDDINGS))
    if not parts:
        return spark.createDataFrame([], "config_id int, doc_id bigint, pos int, vector array<float>")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

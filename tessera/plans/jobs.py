"""Jobs that write tables: text pipelines, combine jobs, incremental merges
and encoder runs.

Each job reads its input with a declared schema and writes Parquet under the
session's shared work folder (``spark.checkpoint.dir``); the query function
returns the written table read back.  Pipelines are saved and reloaded before
they run, so what runs is what a later job would load.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import annotations as A
from ..functions import encoders as E
from ..functions import text as X
from ..functions import vectors as V
from ..operators import (
    CamelCaseTokenizer,
    DocumentAssembler,
    PunctuationCleaner,
    SentenceDetector,
    SentenceEnsemble,
    Tokenizer,
    WordEnsemble,
)
from ..sources.tables import read_distinct, read_table
from .output import VECTOR_FILES, committed, job_folder, list_dirs, write_table
from .texts import raw_texts
from .vectors import SENTENCE_COLUMNS, WORD_COLUMNS, row_audit

PIECES = "text_id bigint, pos int, piece string, begin_pos int, end_pos int, parent int"

WORD_ENCODERS = [
    (E.HASHING_ENCODER, {"width": 768, "seed": 11, "lowercase": True}),
    (E.HASHING_ENCODER, {"width": 768, "seed": 23, "lowercase": False}),
    (E.HASHING_ENCODER, {"width": 768, "seed": 37, "lowercase": True}),
]
# Merges that the incremental piece table keeps side by side.
MERGES_HELD = 64
FOLDED = "merge=folded"
# Tokens that a word encoder of long texts takes at once.
WINDOW = 512
SENTENCE_ENCODERS = [
    (E.HASHING_ENCODER, {"width": 128, "seed": 5, "lowercase": True}),
    (E.HASHING_ENCODER, {"width": 768, "seed": 7, "lowercase": False}),
]


# ---------------------------------------------------------------- pipelines


def subtoken_pipeline() -> Pipeline:
    """Text to camel-case pieces: document, sentences, tokens, pieces."""
    return Pipeline(
        stages=[
            DocumentAssembler(inputCol="text", outputCol="document"),
            SentenceDetector(inputCols=["document"], outputCol="sentence"),
            Tokenizer(inputCols=["sentence"], outputCol="token"),
            CamelCaseTokenizer(inputCols=["token"], outputCol="pieces"),
        ]
    )


def clean_token_pipeline() -> Pipeline:
    """Text to tokens without punctuation marks, sparing ``?`` and ``!``."""
    cleaner = PunctuationCleaner(inputCols=["token"], outputCol="clean").setExceptions(["?"]).addExceptions(["!"])
    return Pipeline(
        stages=[
            DocumentAssembler(inputCol="text", outputCol="document"),
            Tokenizer(inputCols=["document"], outputCol="token"),
            cleaner,
        ]
    )


def word_ensemble_pipeline(encoders=None) -> Pipeline:
    """Text to combined word vectors: document, tokens, all encoders and their mean."""
    return Pipeline(
        stages=[
            DocumentAssembler(inputCol="text", outputCol="document"),
            Tokenizer(inputCols=["document"], outputCol="token"),
            WordEnsemble(inputCols=["token"], outputCol="combined", encoders=encoders or WORD_ENCODERS),
        ]
    )


def sentence_ensemble_pipeline(encoders=None) -> Pipeline:
    """Text to combined sentence vectors: document, sentences, all encoders and their mean."""
    return Pipeline(
        stages=[
            DocumentAssembler(inputCol="text", outputCol="document"),
            SentenceDetector(inputCols=["document"], outputCol="sentence"),
            SentenceEnsemble(inputCols=["sentence"], outputCol="combined", encoders=encoders or SENTENCE_ENCODERS),
        ]
    )


def vector_rows(annotated: DataFrame, text_name: str, col: str = "combined") -> DataFrame:
    return A.exploded(annotated, "text_id", col, "a").select(
        "text_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("a.result").alias(text_name),
        F.col("a.begin").alias("begin_pos"),
        F.col("a.end").alias("end_pos"),
        F.col("a.embeddings").alias("vector"),
    )


def saved_model(pipeline: Pipeline, sample: DataFrame, path: str) -> PipelineModel:
    """Fit (the stages learn nothing), save, and load the model back."""
    pipeline.fit(sample).write().overwrite().save(path)
    return PipelineModel.load(path)


def piece_rows(annotated: DataFrame, col: str = "pieces") -> DataFrame:
    exploded = A.exploded(annotated, "text_id", col, "a")
    return exploded.select(
        "text_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("a.result").alias("piece"),
        F.col("a.begin").alias("begin_pos"),
        F.col("a.end").alias("end_pos"),
        F.col("a.metadata")["token"].cast("int").alias("parent"),
    )


def token_rows(annotated: DataFrame, col: str) -> DataFrame:
    exploded = A.exploded(annotated, "text_id", col, "a")
    return exploded.select(
        "text_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("a.result").alias("token"),
        F.col("a.begin").alias("begin_pos"),
        F.col("a.end").alias("end_pos"),
    )


def subtokens_of(model: PipelineModel, texts: DataFrame) -> DataFrame:
    return piece_rows(model.transform(texts.select("text_id", "text")))


def text_to_subtokens_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Texts to the piece table, through a saved and reloaded pipeline."""
    texts = raw_texts(spark, root, ["text"])
    model = saved_model(subtoken_pipeline(), texts, f"{out}/pipeline")
    return write_table(subtokens_of(model, texts), f"{out}/pieces")


def text_to_subtokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per camel-case piece of each text's sentence tokens."""
    return text_to_subtokens_job(spark, root, job_folder(spark, "text_to_subtokens"))


def text_to_clean_tokens_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Texts to the clean-token table, through a saved and reloaded pipeline."""
    texts = raw_texts(spark, root, ["text"])
    model = saved_model(clean_token_pipeline(), texts, f"{out}/pipeline")
    rows = token_rows(model.transform(texts.select("text_id", "text")), "clean")
    return write_table(rows, f"{out}/tokens")


def text_to_clean_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Whole-text tokens minus punctuation marks other than ``?`` and ``!``."""
    return text_to_clean_tokens_job(spark, root, job_folder(spark, "text_to_clean_tokens"))


# ------------------------------------------------------ incremental merging


def _utc_day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def day_texts(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """One day's deliveries; the range predicate on ``ingested_at`` reaches the scan."""
    start, stop = _utc_day_bounds(day)
    return (
        read_table(spark, root, "texts")
        .where((F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(stop)))
        .select("text_id", "text", "ingested_at")
    )


def _current(spark: SparkSession, store: str) -> str:
    """Folder of the merges that count: the last finished fold and what came after it, or the store itself."""
    for fold in reversed(list_dirs(spark, f"{store}/folds")):
        if committed(spark, f"{store}/folds/{fold}/pieces/{FOLDED}"):
            return f"{store}/folds/{fold}"
    return store


def _committed_merges(spark: SparkSession, folder: str) -> list[str]:
    return [m for m in list_dirs(spark, f"{folder}/pieces") if committed(spark, f"{folder}/pieces/{m}")]


def _read_merges(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    """The rows that finished merges wrote to one table of the store."""
    schema = f"{schema}, merge string"
    folder = _current(spark, store)
    paths = [f"{folder}/{table}/{m}" for m in _committed_merges(spark, folder)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{folder}/{table}").parquet(*paths)


def merged_texts(spark: SparkSession, store: str) -> DataFrame:
    """``text_id, ingested_at, merge`` of every delivery that the store has taken in."""
    return _read_merges(spark, store, "texts", "text_id bigint, ingested_at timestamp")


def days_to_merge(spark: SparkSession, root: str, store: str) -> list[dt.date]:
    """UTC dates of ingestion with deliveries that the store lacks (one row per day reaches the driver)."""
    rows = read_table(spark, root, "texts").select("text_id", "ingested_at")
    if _committed_merges(spark, _current(spark, store)):
        rows = rows.join(merged_texts(spark, store), ["text_id", "ingested_at"], "left_anti")
    days = rows.select(F.floor(F.unix_micros("ingested_at") / F.lit(86_400_000_000)).alias("d")).distinct()
    return sorted(dt.date(1970, 1, 1) + dt.timedelta(days=int(r["d"])) for r in days.collect())


def merge_day(spark: SparkSession, root: str, store: str, day: dt.date, model: PipelineModel) -> None:
    """Add what is new among one day's texts to the piece table at ``store``.

    Each merge writes only its own texts: first the list of deliveries that it
    takes in, then their pieces, which make the merge count.  So a day can be
    merged while it is still filling and again later, and an interrupted merge
    is ignored and done anew.
    """
    start, stop = _utc_day_bounds(day)
    texts = day_texts(spark, root, day)
    known = merged_texts(spark, store).where((F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(stop)))
    key = ["text_id", "ingested_at"]
    folder = _current(spark, store)
    merge = f"merge={day.isoformat()}-{uuid.uuid4().hex}"
    # The list is fixed before the pieces are made, since texts may still arrive.
    taken = write_table(texts.select(*key).join(known, key, "left_anti").distinct(), f"{folder}/texts/{merge}")
    latest = texts.join(taken, key, "left_semi").groupBy("text_id").agg(F.max_by("text", "ingested_at").alias("text"))
    subtokens_of(model, latest.where(X.is_not_blank(F.col("text")))).write.parquet(f"{folder}/pieces/{merge}")


def merged_pieces(spark: SparkSession, store: str) -> DataFrame:
    """The piece table at ``store``: each text's pieces from its latest delivery."""
    pieces = _read_merges(spark, store, "pieces", PIECES)
    texts = merged_texts(spark, store).groupBy("text_id", "merge").agg(F.max("ingested_at").alias("at"))
    newest = texts.groupBy("text_id").agg(F.max(F.struct("at", "merge"))["merge"].alias("newest"))
    # Written first: few texts arrive again, and Spark sends a table it knows to be
    # small to the pieces instead of moving all pieces.
    replaced = texts.join(newest, "text_id").where("merge != newest").select("text_id", "merge")
    replaced = write_table(replaced, job_folder(spark, "replaced_texts"))
    return pieces.join(replaced, ["text_id", "merge"], "left_anti").drop("merge")


def fold_merges(spark: SparkSession, store: str) -> None:
    """Write all merges of the store as one, with only the latest pieces of each text.

    Later merges go beside it and read nothing older.  Deliveries are sorted by
    arrival, so that the merge of a day skips those of other days.  A fold that is
    interrupted does not count, and the merges it was made from stay in place.
    """
    folder = f"{store}/folds/{len(list_dirs(spark, f'{store}/folds')):08d}-{uuid.uuid4().hex}"
    texts = merged_texts(spark, store).select("text_id", "ingested_at")
    texts.repartitionByRange("ingested_at").sortWithinPartitions("ingested_at").write.parquet(f"{folder}/texts/{FOLDED}")
    pieces = merged_pieces(spark, store).repartition("text_id").sortWithinPartitions("text_id", "pos")
    pieces.write.parquet(f"{folder}/pieces/{FOLDED}")


def subtoken_table_incremental_job(spark: SparkSession, root: str, store: str, merges_held: int = MERGES_HELD) -> DataFrame:
    """Merge texts day by day of ingestion into the piece table at ``store``.

    Whenever ``merges_held`` merges stand side by side, they are folded into one.
    """
    sample = spark.createDataFrame([], "text_id bigint, text string")
    model = saved_model(subtoken_pipeline(), sample, f"{store}/_pipeline")
    for day in days_to_merge(spark, root, store):
        merge_day(spark, root, store, day, model)
        if len(_committed_merges(spark, _current(spark, store))) >= merges_held:
            fold_merges(spark, store)
    return merged_pieces(spark, store)


def subtoken_table_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The piece table built by daily merges; equal to the one-shot table."""
    return subtoken_table_incremental_job(spark, root, job_folder(spark, "subtoken_table"))


# ------------------------------------------------------------ combine jobs


def _combine_job(spark, root, table, columns, expected_type, text_name, out) -> DataFrame:
    df = read_distinct(spark, root, table, columns)
    audit = row_audit(df, columns, expected_type)
    counts = ", ".join(f"{c}=%s" for c in columns)
    reason = F.when(
        F.col("status") == "null_column",
        F.concat(F.lit("null column: "), F.concat_ws(", ", *[F.when(F.col(f"n_{c}").isNull(), F.lit(c)) for c in columns])),
    ).when(
        F.col("status") == "count_mismatch",
        F.format_string("unequal counts: " + counts, *[F.col(f"n_{c}") for c in columns]),
    )
    quarantine = audit.where(F.col("status").isin("null_column", "count_mismatch")).select(
        "doc_id", *[f"n_{c}" for c in columns], "status", reason.alias("reason")
    )
    write_table(quarantine, f"{out}/quarantine")
    combined = V.with_combined(df, columns, expected_type, V.AVERAGE, "__c")
    rows = A.exploded(combined, "doc_id", "__c", "p").select(
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("p.begin").alias("begin_pos"),
        F.col("p.end").alias("end_pos"),
        F.col("p.result").alias(text_name),
        F.col("p.vector").alias("vector"),
    )
    return write_table(rows, f"{out}/combined")


def word_vectors_combine_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine misaligned word-vector rows; write per-token mean vectors."""
    out = job_folder(spark, "word_vectors_combine")
    return _combine_job(spark, root, "word_vecs", WORD_COLUMNS, A.WORD_EMBEDDINGS, "token", out)


def sentence_vectors_combine_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine misaligned sentence-vector rows; write per-sentence mean vectors."""
    out = job_folder(spark, "sentence_vectors_combine")
    return _combine_job(spark, root, "sentence_vecs", SENTENCE_COLUMNS, A.SENTENCE_EMBEDDINGS, "sentence", out)


# ---------------------------------------------------------------- encoders


def _sentence_rows(spark, root) -> DataFrame:
    df = raw_texts(spark, root, ["text"])
    ex = df.select("text_id", F.posexplode(X.sentence_spans(F.col("text"))).alias("pos", "s"))
    return ex.select(
        "text_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("s.result").alias("sentence"),
        F.col("s.begin").alias("begin_pos"),
        F.col("s.end").alias("end_pos"),
    )


def embed_tokens(spark: SparkSession, root: str, encoder=WORD_ENCODERS[0]) -> DataFrame:
    """A vector for every token of every text from one word encoder.

    The encoder sees each text's whole token sequence; tokenizing and
    encoding happen in one Arrow pass per batch (``token_vectors``).
    """
    return E.token_vectors(raw_texts(spark, root, ["text"]), "text_id", "text", [encoder]).drop("win_pos")


def embed_long_texts_job(spark: SparkSession, root: str, out: str, encoder=WORD_ENCODERS[0], window: int = WINDOW) -> DataFrame:
    """Token vectors from an encoder that takes at most ``window`` tokens at once, written as a table."""
    vectors = E.token_vectors(raw_texts(spark, root, ["text"]), "text_id", "text", [encoder], window=window)
    return write_table(vectors, out, options=VECTOR_FILES)


def embed_long_texts(spark: SparkSession, root: str) -> DataFrame:
    """A vector for every token of texts of any length, each from the middle of a window of 512 tokens."""
    return embed_long_texts_job(spark, root, job_folder(spark, "embed_long_texts"))


def embed_sentences(spark: SparkSession, root: str, encoder=SENTENCE_ENCODERS[0], case_sensitive: bool = False) -> DataFrame:
    """A vector for every sentence of every text from one sentence encoder."""
    path, opts = encoder
    rows = _sentence_rows(spark, root)
    seen = F.col("sentence") if case_sensitive else F.lower("sentence")
    out = rows.withColumn("e", E.encode_texts(seen, path, opts))
    return out.select("text_id", "pos", "sentence", "begin_pos", "end_pos", F.col("e.vector").alias("vector"))


def embed_token_docs(spark: SparkSession, root: str, encoder=WORD_ENCODERS[0]) -> DataFrame:
    """A vector for every token annotation of the tokenized documents."""
    docs = read_distinct(spark, root, "token_docs", ["tokens"])
    return E.token_vectors(docs, "doc_id", "tokens", [encoder]).drop("token", "win_pos")


def text_to_word_ensemble_job(spark: SparkSession, root: str, out: str, encoders=WORD_ENCODERS) -> DataFrame:
    """Tokens embedded by several word encoders; their float32 mean per token."""
    texts = raw_texts(spark, root, ["text"])
    vectors = E.token_vectors(texts, "text_id", "text", encoders, V.AVERAGE).drop("win_pos")
    return write_table(vectors, out, options=VECTOR_FILES)


def text_to_word_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Per-token mean of three 768-wide word encoders, written as a table."""
    return text_to_word_ensemble_job(spark, root, job_folder(spark, "text_to_word_ensemble"))


def text_to_sentence_ensemble_job(spark: SparkSession, root: str, out: str, encoders=SENTENCE_ENCODERS) -> DataFrame:
    """Sentences embedded by a 128-wide case-insensitive and a 768-wide
    case-sensitive encoder; their element-wise mean, no padding."""
    rows = _sentence_rows(spark, root)
    # The first encoder ignores case itself; the second sees the text as written.
    rows = rows.withColumn("e", E.encode_ensemble(F.col("sentence"), encoders, V.AVERAGE))
    table = rows.select("text_id", "pos", "sentence", "begin_pos", "end_pos", F.col("e.vector").alias("vector"))
    return write_table(table, out)


def text_to_sentence_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Per-sentence mean of two sentence encoders of unequal width."""
    return text_to_sentence_ensemble_job(spark, root, job_folder(spark, "text_to_sentence_ensemble"))

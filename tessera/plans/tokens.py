"""Queries over already-tokenized documents (``token_docs``).

Each document's annotations live in one row, so every query here is a
projection plus ``posexplode`` on the deduplicated table: no join and no
shuffle beyond the one that keeps a single copy of each ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import annotations as A
from ..functions import camel, punctuation
from ..operators.punctuation import PunctuationCleaner
from ..sources.tables import read_distinct
from .output import job_folder, write_table

# The marks of the custom-set cleaning query: full stop, comma, semicolon, colon.
CUSTOM_MARKS = [".", ",", ";", ":"]


def token_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_distinct(spark, root, "token_docs", ["tokens"])


def _pieces_rows(docs: DataFrame, disable_numbers: bool) -> DataFrame:
    exploded = docs.select(
        "doc_id", F.posexplode(camel.split_tokens(F.col("tokens"), disable_numbers)).alias("pos", "p")
    )
    return exploded.select(
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("p.piece").alias("piece"),
        F.col("p.begin").alias("begin_pos"),
        F.col("p.end").alias("end_pos"),
        F.col("p.parent").alias("parent"),
    )


def camel_split(spark: SparkSession, root: str) -> DataFrame:
    """One row per camel-case/digit piece of every token annotation."""
    return _pieces_rows(token_docs(spark, root), disable_numbers=False)


def camel_split_no_numbers(spark: SparkSession, root: str) -> DataFrame:
    """One row per piece when only capitals start a split."""
    return _pieces_rows(token_docs(spark, root), disable_numbers=True)


def camel_modes_diff(spark: SparkSession, root: str) -> DataFrame:
    """Tokens whose pieces differ between the two splitting modes."""
    docs = token_docs(spark, root)
    toks = docs.select("doc_id", F.posexplode(A.of_type(F.col("tokens"), A.TOKEN)).alias("parent", "t"))
    both = toks.select(
        "doc_id",
        F.col("parent").cast("int").alias("parent"),
        F.col("t.result").alias("token"),
        camel.split_text(F.col("t.result"), False).alias("default_pieces"),
        camel.split_text(F.col("t.result"), True).alias("no_number_pieces"),
    )
    return both.where(F.col("default_pieces") != F.col("no_number_pieces"))


def camel_split_column(spark: SparkSession, root: str) -> DataFrame:
    """Each document's token column replaced by its piece annotations."""
    docs = token_docs(spark, root)
    pieces = camel.split_tokens(F.col("tokens"), False)
    as_annotations = F.transform(
        pieces,
        lambda p: F.struct(
            F.lit(A.TOKEN).alias("annotatorType"),
            p["begin"].alias("begin"),
            p["end"].alias("end"),
            p["piece"].alias("result"),
            F.create_map(F.lit("token"), p["parent"].cast("string")).alias("metadata"),
        ),
    )
    return docs.select("doc_id", as_annotations.alias("pieces"))


def _clean_rows(docs: DataFrame, marks) -> DataFrame:
    exploded = docs.select("doc_id", F.posexplode(punctuation.clean(F.col("tokens"), marks)).alias("pos", "a"))
    return exploded.select(
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("a.result").alias("token"),
        F.col("a.begin").alias("begin_pos"),
        F.col("a.end").alias("end_pos"),
        A.metadata_value(F.col("a"), "sentence").alias("sentence"),
    )


def punct_clean(spark: SparkSession, root: str) -> DataFrame:
    """Survivors of default cleaning: tokens that are not one ASCII mark."""
    return _clean_rows(token_docs(spark, root), PunctuationCleaner().effectiveMarks())


def punct_clean_custom(spark: SparkSession, root: str) -> DataFrame:
    """Survivors when the marks are full stop, comma, semicolon and colon."""
    stage = PunctuationCleaner().setPunctuations(CUSTOM_MARKS)
    return _clean_rows(token_docs(spark, root), stage.effectiveMarks())


def punct_clean_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Survivors of default cleaning that spares ``?`` and then also ``!``."""
    stage = PunctuationCleaner().setExceptions(["?"]).addExceptions(["!"])
    return _clean_rows(token_docs(spark, root), stage.effectiveMarks())


def punct_clean_column(spark: SparkSession, root: str) -> DataFrame:
    """Each document's token column replaced by the surviving annotations."""
    docs = token_docs(spark, root)
    marks = PunctuationCleaner().effectiveMarks()
    return docs.select("doc_id", punctuation.clean(F.col("tokens"), marks).alias("cleaned"))


def annotation_results(spark: SparkSession, root: str) -> DataFrame:
    """Each document's annotation texts in order (null column stays null)."""
    docs = token_docs(spark, root)
    return docs.select("doc_id", A.results(F.col("tokens")).alias("results"))


def annotation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Annotation counts before and after cleaning and camel-case splitting."""
    docs = token_docs(spark, root)
    tokens = A.or_empty(F.col("tokens"))
    marks = PunctuationCleaner().effectiveMarks()
    return docs.select(
        "doc_id",
        F.size(tokens).alias("n_all"),
        F.size(A.of_type(F.col("tokens"), A.TOKEN)).alias("n_tokens"),
        punctuation.kept_count(F.col("tokens"), marks).alias("n_clean"),
        F.size(camel.split_tokens(F.col("tokens"), False)).alias("n_pieces"),
    )


def token_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per token annotation with its ordinal, span and sentence."""
    return _token_table(token_docs(spark, root))


def _token_table(docs: DataFrame) -> DataFrame:
    exploded = docs.select("doc_id", F.posexplode(A.of_type(F.col("tokens"), A.TOKEN)).alias("pos", "t"))
    return exploded.select(
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("t.result").alias("token"),
        F.col("t.begin").alias("begin_pos"),
        F.col("t.end").alias("end_pos"),
        A.metadata_value(F.col("t"), "sentence").alias("sentence"),
    )


def pack_tokens(table: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Rebuild one token annotation array per document from token rows.

    A document's rows come from a single input row, so each group is bounded
    by the largest document.  The left join keeps documents without tokens.
    """
    packed = table.groupBy("doc_id").agg(
        F.array_sort(
            F.collect_list(F.struct("pos", "begin_pos", "end_pos", "token"))
        ).alias("rows")
    )
    tokens = F.transform(
        F.col("rows"),
        lambda r: F.struct(
            F.lit(A.TOKEN).alias("annotatorType"),
            r["begin_pos"].alias("begin"),
            r["end_pos"].alias("end"),
            r["token"].alias("result"),
            F.create_map(F.lit("token"), r["pos"].cast("string")).alias("metadata"),
        ),
    )
    packed = packed.select("doc_id", tokens.alias("tokens"))
    empty = F.array().cast(A.PLAIN_ANNOTATIONS)
    return doc_ids.join(packed, "doc_id", "left").select(
        "doc_id", F.coalesce(F.col("tokens"), empty).alias("tokens")
    )


def token_pack(spark: SparkSession, root: str) -> DataFrame:
    """Token table packed back into one annotation array per document."""
    docs = token_docs(spark, root)
    return pack_tokens(_token_table(docs), docs.select("doc_id"))


def span_defects(docs: DataFrame) -> DataFrame:
    """Token annotations whose span disagrees with their text or overlaps
    the previous token's span."""
    toks = A.of_type(F.col("tokens"), A.TOKEN)
    staged = docs.select("doc_id", toks.alias("toks"))
    # Previous token's end, aligned by zipping with the ends shifted by one.
    prev_end = F.concat(F.array(F.lit(None).cast("int")), F.col("toks")["end"])
    paired = staged.select(
        "doc_id",
        F.posexplode(
            F.filter(
                F.zip_with(F.col("toks"), prev_end, lambda t, pe: F.struct(t.alias("t"), pe.alias("prev_end"))),
                lambda x: x["t"].isNotNull(),
            )
        ).alias("pos", "x"),
    )
    t = F.col("x.t")
    bad = (
        ((t["end"] - t["begin"] + 1) != F.length(t["result"]))
        | (t["begin"] < 0)
        | (t["begin"] < F.col("x.prev_end") + 1)
    )
    return paired.where(F.coalesce(bad, F.lit(False))).select(
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        t["result"].alias("token"),
        t["begin"].alias("begin_pos"),
        t["end"].alias("end_pos"),
    )


def token_span_check(spark: SparkSession, root: str) -> DataFrame:
    """Write the tokens with inconsistent spans as a quarantine table."""
    bad = span_defects(token_docs(spark, root))
    return write_table(bad, job_folder(spark, "token_span_quarantine"))


# Reference SQL (DuckDB, tables as views named by table) for the queries
# above whose result SQL can state directly; tests compare the two.

# Each document's annotation texts in array order.
ANNOTATION_RESULTS_SQL = """
WITH docs AS (SELECT DISTINCT ON (doc_id) doc_id, tokens FROM token_docs)
SELECT doc_id, list_transform(tokens, lambda a: a.result) AS results FROM docs
"""

# One row per token annotation with its ordinal among token annotations.
TOKEN_TABLE_SQL = """
WITH docs AS (SELECT DISTINCT ON (doc_id) doc_id, tokens FROM token_docs),
typed AS (
  SELECT doc_id, list_filter(coalesce(tokens, []), lambda a: a.annotatorType = 'token') AS toks FROM docs
),
rows AS (SELECT doc_id, unnest(toks) AS a, generate_subscripts(toks, 1) - 1 AS pos FROM typed)
SELECT doc_id, CAST(pos AS INTEGER) AS pos, a.result AS token, a."begin" AS begin_pos, a."end" AS end_pos,
       a.metadata['sentence'] AS sentence
FROM rows
"""

# Survivors of default cleaning: trimmed text (characters up to U+0020) is
# not one of the 32 ASCII punctuation marks.
PUNCT_CLEAN_SQL = r"""
WITH docs AS (SELECT DISTINCT ON (doc_id) doc_id, tokens FROM token_docs),
kept AS (
  SELECT doc_id, list_filter(
    coalesce(tokens, []),
    lambda a: NOT coalesce(
      regexp_replace(a.result, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        IN ('!', '"', '#', '$', '%', '&', '''', '(', ')', '*', '+', ',', '-', '.', '/', ':', ';', '<', '=', '>',
            '?', '@', '[', '\', ']', '^', '_', '`', '{', '|', '}', '~'),
      false)
  ) AS toks FROM docs
),
rows AS (SELECT doc_id, unnest(toks) AS a, generate_subscripts(toks, 1) - 1 AS pos FROM kept)
SELECT doc_id, CAST(pos AS INTEGER) AS pos, a.result AS token, a."begin" AS begin_pos, a."end" AS end_pos,
       a.metadata['sentence'] AS sentence
FROM rows
"""

# Token annotations whose span length differs from their text, whose begin is
# negative, or which start before the previous token ends.
TOKEN_SPAN_CHECK_SQL = """
WITH docs AS (SELECT DISTINCT ON (doc_id) doc_id, tokens FROM token_docs),
typed AS (
  SELECT doc_id, list_filter(coalesce(tokens, []), lambda a: a.annotatorType = 'token') AS toks FROM docs
),
rows AS (SELECT doc_id, unnest(toks) AS a, generate_subscripts(toks, 1) - 1 AS pos FROM typed),
paired AS (SELECT doc_id, pos, a, lag(a."end") OVER (PARTITION BY doc_id ORDER BY pos) AS prev_end FROM rows)
SELECT doc_id, CAST(pos AS INTEGER) AS pos, a.result AS token, a."begin" AS begin_pos, a."end" AS end_pos
FROM paired
WHERE coalesce(a."end" - a."begin" + 1 <> length(a.result) OR a."begin" < 0 OR a."begin" < prev_end + 1, false)
"""


def is_mark_sql(expr: str, marks) -> str:
    """SQL test: the text, trimmed of characters up to U+0020, is a mark."""
    listed = ", ".join("'" + m.replace("'", "''") + "'" for m in sorted(set(marks)))
    return f"coalesce(regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') IN ({listed}), false)"


def punct_clean_sql(marks) -> str:
    """Reference SQL of cleaning with the given effective marks."""
    test = "NOT " + is_mark_sql("a.result", marks)
    return f"""
WITH docs AS (SELECT DISTINCT ON (doc_id) doc_id, tokens FROM token_docs),
kept AS (SELECT doc_id, list_filter(coalesce(tokens, []), lambda a: {test}) AS toks FROM docs),
rows AS (SELECT doc_id, unnest(toks) AS a, generate_subscripts(toks, 1) - 1 AS pos FROM kept)
SELECT doc_id, CAST(pos AS INTEGER) AS pos, a.result AS token, a."begin" AS begin_pos, a."end" AS end_pos,
       a.metadata['sentence'] AS sentence
FROM rows
"""


# Survivors when only full stop, comma, semicolon and colon are marks.
PUNCT_CLEAN_CUSTOM_SQL = punct_clean_sql(CUSTOM_MARKS)
# Survivors of default cleaning sparing ? and !.
PUNCT_CLEAN_EXCEPTIONS_SQL = punct_clean_sql([m for m in punctuation.DEFAULT_MARKS if m not in ("?", "!")])


def camel_marked_sql(expr: str, disable_numbers: bool = False) -> str:
    """SQL that puts the marker U+E000 at every camel-case boundary of a text
    (global replacements in a fixed order)."""
    passes = (
        [r"([^A-Z])([A-Z])", r"([A-Z])([A-Z][a-z])"]
        if disable_numbers
        else [r"([A-Z0-9])([A-Z][a-z])", r"([a-z])([A-Z])", r"([A-Za-z])([0-9])"]
    )
    for p in passes:
        expr = f"regexp_replace({expr}, '{p}', '\\1' || chr(57344) || '\\2', 'g')"
    return expr


def camel_pieces_sql(expr: str, disable_numbers: bool = False) -> str:
    """SQL list of the non-empty camel-case pieces of a text."""
    return f"list_filter(string_split({camel_marked_sql(expr, disable_numbers)}, chr(57344)), lambda p: length(p) > 0)"


def camel_split_sql(disable_numbers: bool) -> str:
    """Reference SQL of camel-case splitting: a marker is inserted at every
    boundary by global replacements in a fixed order, then the token is split
    at the markers; a piece's begin is the token's begin plus the lengths of
    the pieces before it."""
    marked = camel_marked_sql("coalesce(t.result, '')", disable_numbers)
    return f"""
WITH docs AS (SELECT DISTINCT ON (doc_id) doc_id, tokens FROM token_docs),
typed AS (
  SELECT doc_id, list_filter(coalesce(tokens, []), lambda a: a.annotatorType = 'token') AS toks FROM docs
),
tok AS (SELECT doc_id, unnest(toks) AS t, generate_subscripts(toks, 1) - 1 AS parent FROM typed),
marked AS (
  SELECT doc_id, parent, t."begin" AS b,
         list_filter(string_split({marked}, chr(57344)), lambda p: length(p) > 0) AS parts
  FROM tok
),
pieces AS (SELECT doc_id, parent, b, parts, unnest(parts) AS piece, generate_subscripts(parts, 1) AS k FROM marked),
spans AS (
  SELECT doc_id, parent, piece, k, b + length(array_to_string(list_slice(parts, 1, k - 1), '')) AS begin_pos
  FROM pieces
)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY parent, k) - 1 AS INTEGER) AS pos, piece,
       CAST(begin_pos AS INTEGER) AS begin_pos, CAST(begin_pos + length(piece) - 1 AS INTEGER) AS end_pos,
       CAST(parent AS INTEGER) AS parent
FROM spans
"""


# Pieces of the default split and of the split that ignores digits.
CAMEL_SPLIT_SQL = camel_split_sql(False)
CAMEL_SPLIT_NO_NUMBERS_SQL = camel_split_sql(True)


# Per document: all annotations, token annotations, survivors of default
# cleaning and camel-case pieces.
ANNOTATION_COUNTS_SQL = f"""
WITH docs AS (SELECT DISTINCT ON (doc_id) doc_id, coalesce(tokens, []) AS toks FROM token_docs),
typed AS (SELECT doc_id, toks, list_filter(toks, lambda a: a.annotatorType = 'token') AS tt FROM docs)
SELECT doc_id,
       CAST(len(toks) AS INTEGER) AS n_all,
       CAST(len(tt) AS INTEGER) AS n_tokens,
       CAST(len(list_filter(toks, lambda a: NOT {is_mark_sql("a.result", punctuation.DEFAULT_MARKS)})) AS INTEGER) AS n_clean,
       CAST(coalesce(list_sum(list_transform(tt, lambda a: len({camel_pieces_sql("coalesce(a.result, '')")}))), 0) AS INTEGER)
         AS n_pieces
FROM typed
"""


# Token annotations rebuilt per document, metadata holding only the ordinal.
TOKEN_PACK_SQL = """
WITH docs AS (SELECT DISTINCT ON (doc_id) doc_id, tokens FROM token_docs),
typed AS (SELECT doc_id, list_filter(coalesce(tokens, []), lambda a: a.annotatorType = 'token') AS tt FROM docs)
SELECT doc_id, list_transform(tt, lambda a, i: {'annotatorType': 'token', 'begin': a."begin", 'end': a."end",
       'result': a.result, 'metadata': MAP {'token': CAST(i - 1 AS VARCHAR)}}) AS tokens
FROM typed
"""

# Survivors of default cleaning as token annotations, metadata unchanged.
PUNCT_CLEAN_COLUMN_SQL = f"""
WITH docs AS (SELECT DISTINCT ON (doc_id) doc_id, tokens FROM token_docs),
kept AS (
  SELECT doc_id, list_filter(coalesce(tokens, []), lambda a: NOT {is_mark_sql("a.result", punctuation.DEFAULT_MARKS)}) AS k
  FROM docs
)
SELECT doc_id, list_transform(k, lambda a: {{'annotatorType': 'token', 'begin': a."begin", 'end': a."end",
       'result': a.result, 'metadata': a.metadata}}) AS cleaned
FROM kept
"""

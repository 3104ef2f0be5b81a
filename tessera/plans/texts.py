"""Queries that start from raw texts (``texts``).

The table is read with its declared schema, blank texts are filtered before
the dedup shuffle (copies are exact, so filtering first is equivalent and
shuffles less), and one copy of each ``text_id`` is kept.  Span finding is the
Arrow-batched step; splitting, cleaning and numbering are native.  Results are
``posexplode``-d to one row per item, in the order of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import camel, punctuation
from ..functions import text as X
from ..sources.tables import distinct_by, read_table


def raw_texts(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Non-blank texts, one copy per ``text_id``, with the given columns."""
    df = read_table(spark, root, "texts")
    cols = ["text_id"] + [c for c in columns if c != "text_id"]
    df = df.where(X.is_not_blank(F.col("text"))).select(*cols)
    return distinct_by(df, "text_id")


def _explode_spans(df: DataFrame, spans: Column, name: str, *extra: str) -> DataFrame:
    exploded = df.select("text_id", *extra, F.posexplode(spans).alias("pos", "s"))
    return exploded.select(
        "text_id",
        *extra,
        F.col("pos").cast("int").alias("pos"),
        F.col("s.result").alias(name),
        F.col("s.begin").alias("begin_pos"),
        F.col("s.end").alias("end_pos"),
    )


def assemble_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each text as one document spanning it entirely."""
    df = raw_texts(spark, root, ["text"])
    return df.select(
        "text_id",
        F.col("text").alias("document"),
        F.lit(0).alias("begin_pos"),
        (F.length("text") - 1).cast("int").alias("end_pos"),
    )


def split_sentences(spark: SparkSession, root: str) -> DataFrame:
    """One row per trimmed sentence with its span and ordinal."""
    df = raw_texts(spark, root, ["text"])
    return _explode_spans(df, X.sentence_spans(F.col("text")), "sentence").select(
        "text_id", "pos", "sentence", "begin_pos", "end_pos"
    )


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of each whole text, with its span."""
    df = raw_texts(spark, root, ["text"])
    return _explode_spans(df, X.token_spans(F.col("text")), "token")


def tokenize_by_sentence(spark: SparkSession, root: str) -> DataFrame:
    """Tokens found inside each sentence, with the sentence ordinal."""
    df = raw_texts(spark, root, ["text"])
    exploded = df.select("text_id", F.posexplode(X.sentence_token_spans(F.col("text"))).alias("pos", "s"))
    return exploded.select(
        "text_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("s.segment").alias("sentence"),
        F.col("s.result").alias("token"),
        F.col("s.begin").alias("begin_pos"),
        F.col("s.end").alias("end_pos"),
    )


def clean_pieces(text: Column) -> Column:
    """Camel-case pieces of the tokens of a whole text, minus punctuation
    pieces; ``parent`` counts every token, dropped or not."""
    pieces = camel.split_spans(X.token_spans(text), disable_numbers=False)
    marks = list(punctuation.DEFAULT_MARKS)
    return F.filter(pieces, lambda p: ~punctuation.is_mark(p["piece"], marks))


FLAGGED = T.ArrayType(T.StructType([T.StructField("piece", T.StringType()), T.StructField("first", T.IntegerType())]))


@F.arrow_udf(FLAGGED)
def first_flags(pieces: pa.Array) -> pa.Array:
    """``array<struct<piece, first>>`` over a text's pieces or their texts, with
    ``first`` = 1 on one occurrence of each distinct piece text: counting texts per
    piece then needs no (text, piece) grouping."""
    names = pieces.flatten()
    if pa.types.is_struct(names.type):
        names = pc.struct_field(names, "piece")
    sizes = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False)
    codes = names.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.zeros(len(names), np.int32)
    first[np.unique(np.repeat(np.arange(len(sizes)), sizes) * (len(names) + 1) + codes, return_index=True)[1]] = 1
    structs = pa.StructArray.from_arrays([names, pa.array(first)], names=["piece", "first"])
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), structs)


def piece_occurrences(df: DataFrame, *extra: str) -> DataFrame:
    """One row per surviving piece of each text: extras, piece, first."""
    # Equal pieces are all marks or none is, so marks can be dropped after flagging.
    pieces = camel.split_spans(X.token_spans(F.col("text")), disable_numbers=False)
    # Not a plain explode, for which Spark finds all pieces a second time (see ``annotations.exploded``).
    rows = df.select(*extra, F.explode_outer(first_flags(pieces)).alias("p")).where("p is not null").select(*extra, "p.piece", "p.first")
    return rows.where(~punctuation.is_mark(F.col("piece"), list(punctuation.DEFAULT_MARKS)))


def identifier_pieces(df: DataFrame, *extra: str) -> DataFrame:
    """One row per surviving piece: ``text_id``, extras, pos, piece, span, parent."""
    exploded = df.select("text_id", *extra, F.posexplode_outer(clean_pieces(F.col("text"))).alias("pos", "p"))
    return exploded.where("pos is not null").select(
        "text_id",
        *extra,
        F.col("pos").cast("int").alias("pos"),
        F.col("p.piece").alias("piece"),
        F.col("p.begin").alias("begin_pos"),
        F.col("p.end").alias("end_pos"),
        F.col("p.parent").alias("parent"),
    )


def identifier_clean_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The pieces that remain once identifiers are split and punctuation
    pieces dropped, with spans and parent token ordinals."""
    return identifier_pieces(raw_texts(spark, root, ["text"]))


def identifier_clean_subtokens_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the identifier piece table to ``out`` and return it."""
    from .output import write_table

    return write_table(identifier_clean_pieces(spark, root), out)


def identifier_clean_subtokens(spark: SparkSession, root: str) -> DataFrame:
    """The identifier piece table, written under the session's work folder."""
    from .output import job_folder

    return identifier_clean_subtokens_job(spark, root, job_folder(spark, "identifier_clean_subtokens"))


# Reference SQL (DuckDB, tables as views named by table): each non-blank
# text as one document from 0 to its length minus 1.
ASSEMBLE_DOCUMENTS_SQL = r"""
WITH t AS (SELECT DISTINCT ON (text_id) text_id, text FROM texts)
SELECT text_id, text AS document, 0 AS begin_pos, CAST(length(text) - 1 AS INTEGER) AS end_pos
FROM t WHERE regexp_matches(text, '[^ \t\n\x0B\f\r]')
"""


# Reference SQL for span finding (DuckDB).  Tokens use the tokenizer's
# pattern: a non-edge core, or a run of edge characters.
TOKEN_PATTERN_SQL = (
    r"""'[^ \t\n\x0B\f\r.,;:!?*\-()"''](?:[^ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r.,;:!?*\-()"''])?|[.,;:!?*\-()"'']+'"""
)

# A text is an alternation of tokens and white-space runs, so a running sum
# of item lengths gives each token's begin offset; white space is dropped.
TOKEN_SPANS_CTE_SQL = f"""
t AS (
  SELECT DISTINCT ON (text_id) text_id, text FROM texts WHERE regexp_matches(text, '[^ \\t\\n\\x0B\\f\\r]')
),
listed AS (
  SELECT text_id, regexp_extract_all(text, {TOKEN_PATTERN_SQL} || '|[ \\t\\n\\x0B\\f\\r]+') AS l FROM t
),
items AS (SELECT text_id, unnest(l) AS item, generate_subscripts(l, 1) AS k FROM listed),
placed AS (
  SELECT text_id, item, k,
         sum(length(item)) OVER (PARTITION BY text_id ORDER BY k ROWS UNBOUNDED PRECEDING) - length(item) AS b
  FROM items
),
toks AS (
  SELECT text_id, item AS token, b, row_number() OVER (PARTITION BY text_id ORDER BY k) - 1 AS parent
  FROM placed WHERE NOT regexp_matches(item, '^[ \\t\\n\\x0B\\f\\r]+$')
)"""

# Tokens of each whole text with spans.
TOKENIZE_SQL = f"""
WITH {TOKEN_SPANS_CTE_SQL}
SELECT text_id, CAST(parent AS INTEGER) AS pos, token, CAST(b AS INTEGER) AS begin_pos,
       CAST(b + length(token) - 1 AS INTEGER) AS end_pos
FROM toks
"""


def _identifier_clean_subtokens_sql() -> str:
    from .tokens import camel_pieces_sql, is_mark_sql

    return f"""
WITH {TOKEN_SPANS_CTE_SQL},
split AS (SELECT text_id, parent, b, {camel_pieces_sql("token")} AS parts FROM toks),
pieces AS (SELECT text_id, parent, b, parts, unnest(parts) AS piece, generate_subscripts(parts, 1) AS j FROM split),
kept AS (
  SELECT text_id, parent, j, piece, b + length(array_to_string(list_slice(parts, 1, j - 1), '')) AS begin_pos
  FROM pieces WHERE NOT {is_mark_sql("piece", punctuation.DEFAULT_MARKS)}
)
SELECT text_id, CAST(row_number() OVER (PARTITION BY text_id ORDER BY parent, j) - 1 AS INTEGER) AS pos, piece,
       CAST(begin_pos AS INTEGER) AS begin_pos, CAST(begin_pos + length(piece) - 1 AS INTEGER) AS end_pos,
       CAST(parent AS INTEGER) AS parent
FROM kept
"""


# Pieces of whole-text tokens after camel-case splitting and punctuation removal.
IDENTIFIER_CLEAN_SUBTOKENS_SQL = _identifier_clean_subtokens_sql()

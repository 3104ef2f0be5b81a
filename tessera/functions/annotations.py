"""The annotation data model: schema, constructors and accessors.

An annotation column is ``array<struct<annotatorType, begin, end, result,
metadata, embeddings>>`` and holds one row's annotations in order.  Spans are
0-based code-point offsets with an inclusive end.  Everything here is a plain
Spark ``Column`` expression, so it runs inside the JVM on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOCUMENT = "document"
SENTENCE = "sentence"
TOKEN = "token"
WORD_EMBEDDINGS = "word_embeddings"
SENTENCE_EMBEDDINGS = "sentence_embeddings"

ANNOTATION = T.StructType(
    [
        T.StructField("annotatorType", T.StringType()),
        T.StructField("begin", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("result", T.StringType()),
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
        T.StructField("embeddings", T.ArrayType(T.FloatType())),
    ]
)
ANNOTATIONS = T.ArrayType(ANNOTATION)

# Annotation without a vector, as emitted in token-only output columns.
PLAIN_ANNOTATION = T.StructType([f for f in ANNOTATION.fields if f.name != "embeddings"])
PLAIN_ANNOTATIONS = T.ArrayType(PLAIN_ANNOTATION)



#: Where a column's schema metadata names the type of its annotations.
TYPE_KEY = "annotator_type"


def declared(df: DataFrame, column: str, annotator_type: str) -> DataFrame:
    """The same rows, with the column's annotation type noted in the schema."""
    return df.withMetadata(column, df.schema[column].metadata | {TYPE_KEY: annotator_type})


def annotation_type(schema: T.StructType, column: str) -> str | None:
    """The annotation type that a column was declared with, null if none was.

    Raises ``ValueError`` if there is no such column or it holds no annotations.
    """
    if column not in schema.names:
        raise ValueError(f"no column {column} among {', '.join(schema.names)}")
    kind = schema[column].dataType
    if not isinstance(kind, T.ArrayType) or not isinstance(kind.elementType, T.StructType) or "annotatorType" not in kind.elementType.names:
        raise ValueError(f"column {column} holds {kind.simpleString()[:80]}, not annotations")
    return schema[column].metadata.get(TYPE_KEY)


def annotation(
    annotator_type: str | Column,
    begin: Column,
    end: Column,
    result: Column,
    metadata: Column,
    embeddings: Column | None = None,
) -> Column:
    """Build one annotation struct with the canonical field names and types."""
    if isinstance(annotator_type, str):
        annotator_type = F.lit(annotator_type)
    return F.struct(
        annotator_type.alias("annotatorType"),
        begin.cast("int").alias("begin"),
        end.cast("int").alias("end"),
        result.alias("result"),
        metadata.cast(T.MapType(T.StringType(), T.StringType())).alias("metadata"),
        (embeddings if embeddings is not None else F.array().cast(T.ArrayType(T.FloatType()))).alias("embeddings"),
    )


def plain(a: Column) -> Column:
    """Drop the vector of an annotation struct (token-only output form)."""
    return F.struct(
        a["annotatorType"].alias("annotatorType"),
        a["begin"].alias("begin"),
        a["end"].alias("end"),
        a["result"].alias("result"),
        a["metadata"].alias("metadata"),
    )


def or_empty(col: Column) -> Column:
    """A null annotation column counts as empty (the column keeps its own
    struct type, with or without vectors)."""
    return F.coalesce(col, F.array())


def of_type(col: Column, annotator_type: str) -> Column:
    """Keep the annotations of one type, in order; null counts as empty."""
    return F.filter(or_empty(col), lambda a: a["annotatorType"] == F.lit(annotator_type))


def results(col: Column) -> Column:
    """The texts of an annotation column, in order (null stays null)."""
    return col["result"]


def metadata_value(a: Column, key: str) -> Column:
    """A metadata value of an annotation, null when the map or key is absent."""
    return F.try_element_at(a["metadata"], F.lit(key))


def exploded(df: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """``key, pos, name``: one row per element of an array column, its place first.

    For a plain ``posexplode`` Spark also filters on the array's size before it,
    which computes the column, a whole pipeline perhaps, a second time.
    """
    return df.select(key, F.posexplode_outer(column).alias("pos", name)).where("pos is not null")

"""Queries over the word- and sentence-vector tables.

Combining models is a projection over each row's k annotation columns, so it
needs no join: position alignment happens inside the row.  Profiles explode
vectors to one value per row and aggregate by (model, dim) with partial
aggregation, so a dimension's billions of values never meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import annotations as A
from ..functions import vectors as V
from ..sources.tables import read_distinct

WORD_COLUMNS = ["enc_a", "enc_b", "enc_c"]
SENTENCE_COLUMNS = ["sent_small", "sent_large"]


def word_vecs(spark: SparkSession, root: str) -> DataFrame:
    return read_distinct(spark, root, "word_vecs", WORD_COLUMNS)


def sentence_vecs(spark: SparkSession, root: str) -> DataFrame:
    return read_distinct(spark, root, "sentence_vecs", SENTENCE_COLUMNS)


def combined_positions(
    df: DataFrame, columns: Sequence[str], expected_type: str, mode: str, key: str = "doc_id"
) -> DataFrame:
    """One row per combined position of aligned rows: key, pos, p (struct)."""
    combined = V.with_combined(df.select(key, *columns), columns, expected_type, mode, "__combined")
    return A.exploded(combined, key, "__combined", "p")


def _word_rows(spark, root, mode, with_metadata=False) -> DataFrame:
    rows = combined_positions(word_vecs(spark, root), WORD_COLUMNS, A.WORD_EMBEDDINGS, mode)
    cols = [
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("p.begin").alias("begin_pos"),
        F.col("p.end").alias("end_pos"),
        F.col("p.result").alias("token"),
        F.col("p.vector").alias("vector"),
    ]
    if with_metadata:
        cols.append(F.map_filter(F.col("p.metadata"), lambda k, v: k != F.lit("pieceId")).alias("metadata"))
    return rows.select(*cols)


def _sentence_rows(spark, root, mode) -> DataFrame:
    rows = combined_positions(sentence_vecs(spark, root), SENTENCE_COLUMNS, A.SENTENCE_EMBEDDINGS, mode)
    return rows.select(
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("p.begin").alias("begin_pos"),
        F.col("p.end").alias("end_pos"),
        F.col("p.result").alias("sentence"),
        F.col("p.vector").alias("vector"),
    )


def word_vectors_avg(spark: SparkSession, root: str) -> DataFrame:
    """Per-token float32 mean of three word encoders; enc_a's metadata minus pieceId."""
    return _word_rows(spark, root, V.AVERAGE, with_metadata=True)


def word_vectors_max(spark: SparkSession, root: str) -> DataFrame:
    """Per-token element-wise maximum of three word encoders."""
    return _word_rows(spark, root, V.MAX)


def word_vectors_min(spark: SparkSession, root: str) -> DataFrame:
    """Per-token element-wise minimum of three word encoders."""
    return _word_rows(spark, root, V.MIN)


def sentence_vectors_avg(spark: SparkSession, root: str) -> DataFrame:
    """Per-sentence float32 mean of a 16- and a 64-wide sentence encoder."""
    return _sentence_rows(spark, root, V.AVERAGE)


def sentence_vectors_max(spark: SparkSession, root: str) -> DataFrame:
    """Per-sentence element-wise maximum of two sentence encoders."""
    return _sentence_rows(spark, root, V.MAX)


def sentence_vectors_min(spark: SparkSession, root: str) -> DataFrame:
    """Per-sentence element-wise minimum of two sentence encoders."""
    return _sentence_rows(spark, root, V.MIN)


def explode_annotations(spark: SparkSession, root: str) -> DataFrame:
    """One row per annotation of each encoder column, any type, unchanged."""
    df = word_vecs(spark, root)
    per_model = F.explode(
        F.array(*[F.struct(F.lit(c).alias("model"), F.col(c).alias("anns")) for c in WORD_COLUMNS])
    )
    models = df.select("doc_id", per_model.alias("m"))
    exploded = models.select("doc_id", F.col("m.model").alias("model"), F.posexplode("m.anns").alias("pos", "a"))
    return exploded.select(
        "doc_id",
        "model",
        F.col("pos").cast("int").alias("pos"),
        F.col("a.annotatorType").alias("annotator_type"),
        F.col("a.result").alias("token"),
        F.col("a.begin").alias("begin_pos"),
        F.col("a.end").alias("end_pos"),
        F.col("a.metadata").alias("metadata"),
        F.col("a.embeddings").alias("vector"),
    )


def row_audit(df: DataFrame, columns: Sequence[str], expected_type: str) -> DataFrame:
    """Per row: typed counts per column and the defects that stop or distort combining."""
    counts = [V.typed_count(F.col(c), expected_type).alias(f"n_{c}") for c in columns]

    def other(c):
        return F.size(F.filter(A.or_empty(F.col(c)), lambda a: ~a["annotatorType"].eqNullSafe(F.lit(expected_type))))

    def short(c):
        typed = A.of_type(F.col(c), expected_type)
        sizes = F.transform(typed, lambda a: F.coalesce(F.size(a["embeddings"]), F.lit(0)))
        longest = F.array_max(sizes)
        return F.size(F.filter(sizes, lambda s: s < longest))

    def nans(c):
        per = F.transform(
            A.or_empty(F.col(c)),
            lambda a: F.size(F.filter(F.coalesce(a["embeddings"], F.array().cast("array<float>")), lambda x: F.isnan(x))),
        )
        return F.aggregate(per, F.lit(0), lambda acc, x: acc + x)

    staged = df.select(
        "doc_id",
        *counts,
        sum((other(c) for c in columns[1:]), other(columns[0])).cast("int").alias("other_types"),
        sum((short(c) for c in columns[1:]), short(columns[0])).cast("int").alias("short_vectors"),
        sum((nans(c) for c in columns[1:]), nans(columns[0])).cast("int").alias("nan_values"),
    )
    n = [F.col(f"n_{c}") for c in columns]
    any_null = F.lit(False)
    for x in n:
        any_null = any_null | x.isNull()
    all_zero = F.lit(True)
    differ = F.lit(False)
    for x in n:
        all_zero = all_zero & (x == 0)
    for x in n[1:]:
        differ = differ | (x != n[0])
    status = (
        F.when(any_null, "null_column").when(all_zero, "empty").when(differ, "count_mismatch").otherwise("ok")
    )
    return staged.withColumn("status", status)


def word_vector_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counts and defects of each word-vector row."""
    return row_audit(word_vecs(spark, root), WORD_COLUMNS, A.WORD_EMBEDDINGS)


def sentence_vector_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counts and defects of each sentence-vector row."""
    return row_audit(sentence_vecs(spark, root), SENTENCE_COLUMNS, A.SENTENCE_EMBEDDINGS)


def _typed_annotations(spark, root) -> DataFrame:
    """Every word_embeddings annotation with its model name."""
    df = word_vecs(spark, root)
    per_model = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("model"), A.of_type(F.col(c), A.WORD_EMBEDDINGS).alias("anns"))
                for c in WORD_COLUMNS
            ]
        )
    )
    models = df.select(per_model.alias("m"))
    return models.select(F.col("m.model").alias("model"), F.explode("m.anns").alias("a"))


def _dimension_values(spark, root) -> DataFrame:
    anns = _typed_annotations(spark, root)
    return anns.select("model", F.posexplode("a.embeddings").alias("dim", "value")).select(
        "model", F.col("dim").cast("int").alias("dim"), "value"
    )


def vector_dimension_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per model and dimension: count, NaNs, mean, sample stddev, min and max."""
    vals = _dimension_values(spark, root)
    v = F.when(~F.isnan("value"), F.col("value").cast("double"))
    return vals.groupBy("model", "dim").agg(
        F.count(v).alias("n"),
        F.sum(F.isnan("value").cast("long")).alias("nan_count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def approx_dimension_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per model and dimension: approximate 5th, 50th and 95th percentiles.

    ``percentile_approx`` merges per-partition sketches, so every dimension's
    quantiles are found without sorting or gathering its values.
    """
    vals = _dimension_values(spark, root).where(~F.isnan("value"))
    qs = F.percentile_approx(F.col("value").cast("double"), [0.05, 0.5, 0.95], accuracy)
    agg = vals.groupBy("model", "dim").agg(qs.alias("q"))
    return agg.select("model", "dim", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def oov_rate_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Share of each encoder's tokens that fell outside its vocabulary."""
    anns = _typed_annotations(spark, root)
    oov = (A.metadata_value(F.col("a"), "isOOV") == F.lit("true")).cast("long")
    agg = anns.groupBy("model").agg(F.count("*").alias("tokens"), F.sum(F.coalesce(oov, F.lit(0))).alias("oov"))
    return agg.select("model", "tokens", "oov", (F.col("oov") / F.col("tokens")).alias("rate"))


def doc_vectors_from_words(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each document's combined word vectors, as doubles.

    A document's positions come from one input row, so pooling is an
    in-row fold; nothing is shuffled.
    """
    df = word_vecs(spark, root)
    combined = V.with_combined(df, WORD_COLUMNS, A.WORD_EMBEDDINGS, V.AVERAGE, "c")
    vecs = combined.where(F.size("c") > 0).select("doc_id", F.col("c")["vector"].alias("vs"))

    def pooled(vs):
        width = F.array_max(F.transform(vs, lambda v: F.size(v)))

        def dim(d):
            vals = F.transform(F.filter(vs, lambda v: F.size(v) > d), lambda v: F.get(v, d).cast("double"))
            total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x)
            return total / F.size(vals)

        return F.when(width > 0, F.transform(F.sequence(F.lit(0), width - 1), dim)).otherwise(
            F.array().cast("array<double>")
        )

    # Bind the vector list once so the per-dimension lambdas reuse it.
    pooled_once = F.transform(F.array(F.col("vs")), pooled)[0]
    return vecs.select("doc_id", F.size("vs").cast("int").alias("n_tokens"), pooled_once.alias("vector"))


# Reference SQL (DuckDB, tables as views named by table) for the queries
# above whose result SQL can state directly; tests compare the two.

# Share of each encoder's word_embeddings annotations flagged out of vocabulary.
OOV_RATE_SQL = """
WITH docs AS (SELECT DISTINCT ON (doc_id) * FROM word_vecs),
anns AS (
  SELECT 'enc_a' AS model, unnest(enc_a) AS a FROM docs
  UNION ALL SELECT 'enc_b', unnest(enc_b) FROM docs
  UNION ALL SELECT 'enc_c', unnest(enc_c) FROM docs
)
SELECT model, count(*) AS tokens,
       sum(CASE WHEN a.metadata['isOOV'] = 'true' THEN 1 ELSE 0 END)::BIGINT AS oov,
       sum(CASE WHEN a.metadata['isOOV'] = 'true' THEN 1 ELSE 0 END)::DOUBLE / count(*) AS rate
FROM anns WHERE a.annotatorType = 'word_embeddings' GROUP BY model
"""

# Per model and dimension: count, NaNs, mean, sample deviation, min and max
# of the non-NaN values.
VECTOR_DIMENSION_STATS_SQL = """
WITH docs AS (SELECT DISTINCT ON (doc_id) * FROM word_vecs),
anns AS (
  SELECT 'enc_a' AS model, unnest(enc_a) AS a FROM docs
  UNION ALL SELECT 'enc_b', unnest(enc_b) FROM docs
  UNION ALL SELECT 'enc_c', unnest(enc_c) FROM docs
),
vals AS (
  SELECT model, unnest(a.embeddings) AS v, generate_subscripts(a.embeddings, 1) - 1 AS dim
  FROM anns WHERE a.annotatorType = 'word_embeddings'
)
SELECT model, CAST(dim AS INTEGER) AS dim,
       count(*) FILTER (WHERE NOT isnan(v)) AS n,
       count(*) FILTER (WHERE isnan(v)) AS nan_count,
       avg(v::DOUBLE) FILTER (WHERE NOT isnan(v)) AS mean,
       stddev_samp(v::DOUBLE) FILTER (WHERE NOT isnan(v)) AS stddev,
       min(v::DOUBLE) FILTER (WHERE NOT isnan(v)) AS min,
       max(v::DOUBLE) FILTER (WHERE NOT isnan(v)) AS max
FROM vals GROUP BY model, dim
"""

# Every annotation of each encoder column, any type, unchanged.
EXPLODE_ANNOTATIONS_SQL = """
WITH docs AS (SELECT DISTINCT ON (doc_id) * FROM word_vecs),
cols AS (
  SELECT doc_id, 'enc_a' AS model, enc_a AS anns FROM docs
  UNION ALL SELECT doc_id, 'enc_b', enc_b FROM docs
  UNION ALL SELECT doc_id, 'enc_c', enc_c FROM docs
),
rows AS (SELECT doc_id, model, unnest(anns) AS a, generate_subscripts(anns, 1) - 1 AS pos FROM cols)
SELECT doc_id, model, CAST(pos AS INTEGER) AS pos, a.annotatorType AS annotator_type, a.result AS token,
       a."begin" AS begin_pos, a."end" AS end_pos, a.metadata AS metadata, a.embeddings AS vector
FROM rows
"""


def row_audit_sql(table: str, columns: Sequence[str], expected_type: str) -> str:
    """Reference SQL of ``row_audit`` for one vector table."""
    typed = {c: f"list_filter(coalesce({c}, []), lambda a: a.annotatorType = '{expected_type}')" for c in columns}
    counts = ",\n    ".join(f"CAST(CASE WHEN {c} IS NULL THEN NULL ELSE len({typed[c]}) END AS INTEGER) AS n_{c}" for c in columns)
    other = " + ".join(
        f"len(list_filter(coalesce({c}, []), lambda a: a.annotatorType IS DISTINCT FROM '{expected_type}'))" for c in columns
    )
    sizes = ",\n    ".join(
        f"list_transform({typed[c]}, lambda a: coalesce(len(a.embeddings), 0)) AS s_{c}" for c in columns
    )
    nans = " + ".join(
        f"coalesce(list_sum(list_transform(coalesce({c}, []), "
        f"lambda a: len(list_filter(coalesce(a.embeddings, []), lambda x: isnan(x))))), 0)"
        for c in columns
    )
    short = " + ".join(f"len(list_filter(s_{c}, lambda s: s < list_max(s_{c})))" for c in columns)
    n = [f"n_{c}" for c in columns]
    any_null = " OR ".join(f"{x} IS NULL" for x in n)
    all_zero = " AND ".join(f"{x} = 0" for x in n)
    differ = " OR ".join(f"{x} <> {n[0]}" for x in n[1:]) or "false"
    return f"""
WITH docs AS (SELECT DISTINCT ON (doc_id) * FROM {table}),
staged AS (
  SELECT doc_id,
    {counts},
    CAST({other} AS INTEGER) AS other_types,
    CAST({nans} AS INTEGER) AS nan_values,
    {sizes}
  FROM docs
)
SELECT doc_id, {", ".join(n)}, other_types, CAST({short} AS INTEGER) AS short_vectors, nan_values,
       CASE WHEN {any_null} THEN 'null_column' WHEN {all_zero} THEN 'empty'
            WHEN {differ} THEN 'count_mismatch' ELSE 'ok' END AS status
FROM staged
"""


# Per word-vector row: typed counts per encoder and the defects that stop or
# distort combining.
WORD_VECTOR_ROW_AUDIT_SQL = row_audit_sql("word_vecs", WORD_COLUMNS, A.WORD_EMBEDDINGS)
# The same audit for the sentence-vector table.
SENTENCE_VECTOR_ROW_AUDIT_SQL = row_audit_sql("sentence_vecs", SENTENCE_COLUMNS, A.SENTENCE_EMBEDDINGS)


def combine_sql(table: str, columns: Sequence[str], expected_type: str, mode: str, text_name: str, drop_piece_id: bool) -> str:
    """Reference SQL of combining ``columns`` of ``table`` position by position.

    The float32 sum is written out term by term (DuckDB keeps FLOAT + FLOAT
    in float32), then divided in double and cast back to float32.
    """
    mode = V.normalize_mode(mode)
    names = [f"x{i}" for i in range(len(columns))]
    typed = ",\n    ".join(
        f"list_filter(coalesce({c}, []), lambda a: a.annotatorType = '{expected_type}') AS {n}" for c, n in zip(columns, names)
    )
    same = " AND ".join(f"len({n}) = len({names[0]})" for n in names[1:]) or "true"
    vals = [f"{n}[i].embeddings[d]" for n in names]
    if mode == V.AVERAGE:
        total = "CAST(0 AS FLOAT)" + "".join(f" + coalesce({v}, CAST(0 AS FLOAT))" for v in vals)
        count = " + ".join(f"CAST({v} IS NOT NULL AS INTEGER)" for v in vals)
        value = f"CAST(CAST({total} AS DOUBLE) / ({count}) AS FLOAT)"
    elif len(vals) == 1:
        value = vals[0]
    else:
        value = ("greatest" if mode == V.MAX else "least") + "(" + ", ".join(vals) + ")"
    width = "greatest(" + ", ".join(f"coalesce(len({n}[i].embeddings), 0)" for n in names) + ")" if len(names) > 1 else f"coalesce(len({names[0]}[i].embeddings), 0)"
    first = names[0]
    extra = ""
    if drop_piece_id:
        extra = (
            f",\n       map_from_entries(list_filter(map_entries({first}[i].metadata), lambda e: e.key <> 'pieceId')) AS metadata"
        )
    return f"""
WITH docs AS (SELECT DISTINCT ON (doc_id) * FROM {table}),
typed AS (
  SELECT doc_id,
    {typed}
  FROM docs
),
aligned AS (SELECT * FROM typed WHERE {same} AND len({first}) > 0),
positions AS (SELECT *, unnest(range(1, len({first}) + 1)) AS i FROM aligned)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS pos, {first}[i]."begin" AS begin_pos, {first}[i]."end" AS end_pos,
       {first}[i].result AS {text_name},
       list_transform(range(1, {width} + 1), lambda d: {value}) AS vector{extra}
FROM positions
"""


# Element-wise mean, maximum and minimum of the three word encoders per token.
WORD_VECTORS_AVG_SQL = combine_sql("word_vecs", WORD_COLUMNS, A.WORD_EMBEDDINGS, V.AVERAGE, "token", True)
WORD_VECTORS_MAX_SQL = combine_sql("word_vecs", WORD_COLUMNS, A.WORD_EMBEDDINGS, V.MAX, "token", False)
WORD_VECTORS_MIN_SQL = combine_sql("word_vecs", WORD_COLUMNS, A.WORD_EMBEDDINGS, V.MIN, "token", False)
# The same for the two sentence encoders per sentence.
SENTENCE_VECTORS_AVG_SQL = combine_sql("sentence_vecs", SENTENCE_COLUMNS, A.SENTENCE_EMBEDDINGS, V.AVERAGE, "sentence", False)
SENTENCE_VECTORS_MAX_SQL = combine_sql("sentence_vecs", SENTENCE_COLUMNS, A.SENTENCE_EMBEDDINGS, V.MAX, "sentence", False)
SENTENCE_VECTORS_MIN_SQL = combine_sql("sentence_vecs", SENTENCE_COLUMNS, A.SENTENCE_EMBEDDINGS, V.MIN, "sentence", False)

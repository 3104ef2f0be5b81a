"""Rules of the splitting, cleaning and combining functions and stages."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from tessera.functions import annotations as A
from tessera.functions import camel, punctuation
from tessera.functions import vectors as V
from tessera.operators import (
    CamelCaseTokenizer,
    PunctuationCleaner,
    SentenceEmbeddingsAggregator,
    WordEmbeddingsAggregator,
)

CAMEL_CASES = [
    ("camelCaseTokenizer", "camel Case Tokenizer", "camel Case Tokenizer"),
    ("XMLHttpRequest", "XML Http Request", "XML Http Request"),
    ("22Feb2023", "22 Feb 2023", "22 Feb2023"),
    ("free3D", "free 3D", "free3 D"),
    ("utf8mb4", "utf 8mb 4", "utf8mb4"),
    ("A1B2", "A 1B 2", "A1 B2"),
    ("Record(String", "Record(String", "Record( String"),
    ("MAX_VALUE", "MAX_VALUE", "MAX_ VALUE"),
    ("caféBar", "caféBar", "café Bar"),
    ("snake_case", "snake_case", "snake_case"),
    ("ABC", "ABC", "ABC"),
    ("aAaA", "a Aa A", "a Aa A"),
    ("AAaAAa", "A Aa A Aa", "A Aa A Aa"),
]


def test_camel_edge_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CAMEL_CASES], "t string")
    got = df.select(
        "t",
        F.array_join(camel.split_text(F.col("t"), False), " ").alias("d"),
        F.array_join(camel.split_text(F.col("t"), True), " ").alias("n"),
    ).collect()
    found = {r["t"]: (r["d"], r["n"]) for r in got}
    for token, default, no_numbers in CAMEL_CASES:
        assert found[token] == (default, no_numbers), token


def test_pieces_concatenate_and_spans(spark):
    tokens = [A.annotation(A.TOKEN, F.lit(10), F.lit(30), F.lit("getXMLHttpRequest2Go"), F.create_map())]
    df = spark.range(1).select(F.array(*tokens).alias("tokens"))
    pieces = df.select(camel.split_tokens(F.col("tokens"))).first()[0]
    assert "".join(p["piece"] for p in pieces) == "getXMLHttpRequest2Go"
    pos = 10
    for p in pieces:
        assert (p["begin"], p["end"]) == (pos, pos + len(p["piece"]) - 1)
        pos += len(p["piece"])


def _token_col(texts):
    return F.array(
        *[A.annotation(A.TOKEN, F.lit(i), F.lit(i), F.lit(t), F.create_map(F.lit("sentence"), F.lit("0"))) for i, t in enumerate(texts)]
    )


@pytest.mark.parametrize(
    "tokens,stage,survivors",
    [
        ([".", "...", "\t, ", "", " a "], PunctuationCleaner(), ["...", "", " a "]),
        (["x", ".", "xx"], PunctuationCleaner().setPunctuations(["x"]), [".", "xx"]),
        ([".", "\\."], PunctuationCleaner().setPunctuations(["\\."]), ["."]),
        (["?", "!", "."], PunctuationCleaner().setExceptions(["?"]).addExceptions(["!"]), ["?", "!"]),
    ],
)
def test_punctuation_rules(spark, tokens, stage, survivors):
    df = spark.range(1).select(_token_col(tokens).alias("token"))
    out = stage.setInputCols(["token"]).setOutputCol("clean").transform(df)
    assert [a["result"] for a in out.first()["clean"]] == survivors


@pytest.mark.parametrize("marks", [["ab"], [""], ["\\.x"]])
def test_invalid_marks_rejected(marks):
    with pytest.raises(ValueError):
        PunctuationCleaner().setPunctuations(marks)


def test_cleaning_is_idempotent(spark):
    df = spark.range(1).select(_token_col([".", "a", "(.)", ";", "b!", "…"]).alias("t"))
    once = df.select(punctuation.clean(F.col("t")).alias("c"))
    twice = once.select(punctuation.clean(F.col("c")).alias("c"))
    assert [a["result"] for a in once.first()["c"]] == [a["result"] for a in twice.first()["c"]]


VECTOR_CASES = [
    ([[1, 4], [3, 2]], [2, 3], [3, 4], [1, 2]),
    ([[1], [3, -2, 6]], [2, -2, 6], [3, -2, 6], [1, -2, 6]),
    ([[1], [2, 4], [3, 8, 5]], [2, 6, 5], [3, 8, 5], [1, 4, 5]),
    ([[5, 7]], [5, 7], [5, 7], [5, 7]),
]


@pytest.mark.parametrize("inputs,mean,hi,lo", VECTOR_CASES)
def test_vector_modes(spark, inputs, mean, hi, lo):
    cols = [F.array(*[F.lit(float(x)).cast("float") for x in v]) for v in inputs]
    row = spark.range(1).select(
        V.combine_vectors(cols, "average").alias("a"),
        V.combine_vectors(cols, " MAX ").alias("x"),
        V.combine_vectors(cols, "min").alias("n"),
    ).first()
    assert row["a"] == [float(x) for x in mean]
    assert row["x"] == [float(x) for x in hi]
    assert row["n"] == [float(x) for x in lo]


def test_nan_ordering(spark):
    nan = F.lit(float("nan")).cast("float")
    cols = [F.array(nan, F.lit(1.0).cast("float")), F.array(F.lit(2.0).cast("float"), nan)]
    row = spark.range(1).select(
        V.combine_vectors(cols, "average").alias("a"),
        V.combine_vectors(cols, "max").alias("x"),
        V.combine_vectors(cols, "min").alias("n"),
    ).first()
    assert all(math.isnan(v) for v in row["a"])
    assert all(math.isnan(v) for v in row["x"])
    assert row["n"] == [2.0, 1.0]


@pytest.mark.parametrize("bad", ["avg", "mean", "", None])
def test_mode_validation(bad):
    if bad is None:
        assert V.normalize_mode(bad) == "average"
    else:
        with pytest.raises(ValueError):
            WordEmbeddingsAggregator().setAggregator(bad)


def _vector_col(atype, vectors, texts=None):
    texts = texts or [f"w{i}" for i in range(len(vectors))]
    return F.array(
        *[
            A.annotation(
                atype,
                F.lit(i),
                F.lit(i),
                F.lit(t),
                F.create_map(F.lit("pieceId"), F.lit("1"), F.lit("sentence"), F.lit("0")),
                F.array(*[F.lit(float(x)).cast("float") for x in v]),
            )
            for i, (t, v) in enumerate(zip(texts, vectors))
        ]
    )


def test_recorded_word_mean(spark):
    # Dimensions 1, 2 and 768 of the recorded first token; the rest is filler.
    rng = np.random.default_rng(3)
    cols = []
    for first, second, last in [
        (0.468545, 0.5143562, -0.284128),
        (1.3355583, 0.32420504, -0.028696287),
        (1.1342475, -1.3855544, -1.5632466),
    ]:
        v = rng.standard_normal(768).astype(np.float32).tolist()
        v[0], v[1], v[767] = first, second, last
        cols.append(v)
    df = spark.range(1).select(
        *[_vector_col(A.WORD_EMBEDDINGS, [v], ["this" if i != 1 else "This"]).alias(f"m{i}") for i, v in enumerate(cols)]
    )
    stage = WordEmbeddingsAggregator(inputCols=["m0", "m1", "m2"], outputCol="mean")
    out = stage.transform(df).first()["mean"][0]
    assert out["result"] == "this"
    assert "pieceId" not in out["metadata"]
    vec = np.array(out["embeddings"], dtype=np.float32)
    assert vec[0] == np.float32(0.9794502)
    assert vec[1] == np.float32(-0.18233107)
    assert vec[767] == np.float32(-0.625357)


def test_recorded_sentence_mean_unequal_widths(spark):
    rng = np.random.default_rng(5)
    small = rng.standard_normal(128).astype(np.float32).tolist()
    large = rng.standard_normal(768).astype(np.float32).tolist()
    small[0], small[127] = -1.7156026, -0.56343377
    large[0], large[127], large[128], large[767] = 0.021504262, 0.2752791, 0.168728, -0.11623201
    df = spark.range(1).select(
        _vector_col(A.SENTENCE_EMBEDDINGS, [small]).alias("s"),
        _vector_col(A.SENTENCE_EMBEDDINGS, [large]).alias("l"),
    )
    out = SentenceEmbeddingsAggregator(inputCols=["s", "l"], outputCol="m").transform(df).first()["m"][0]
    vec = np.array(out["embeddings"], dtype=np.float32)
    assert len(vec) == 768
    assert out["metadata"]["pieceId"] == "1"
    assert vec[0] == np.float32(-0.8470492)
    assert vec[127] == np.float32(-0.14407733)
    assert vec[128] == np.float32(0.168728)
    assert vec[767] == np.float32(-0.11623201)


def test_float32_sum_in_column_order(spark):
    vals = [np.float32(x) for x in (0.1, 0.2, 0.3)]
    expected = np.float32(((np.float32(0) + vals[0]) + vals[1]) + vals[2])
    expected = np.float32(np.float64(expected) / 3)
    cols = [F.array(F.lit(float(v)).cast("float")) for v in vals]
    got = spark.range(1).select(V.combine_vectors(cols, "average").alias("a")).first()["a"][0]
    assert np.float32(got) == expected


def test_misaligned_and_empty_rows(spark):
    one = _vector_col(A.WORD_EMBEDDINGS, [[1.0], [2.0]])
    two = _vector_col(A.WORD_EMBEDDINGS, [[1.0]])
    df = spark.range(1).select(
        one.alias("a"), two.alias("b"), F.array().cast(A.ANNOTATIONS).alias("e"), F.lit(None).cast(A.ANNOTATIONS).alias("z")
    )
    out = V.with_combined(df, ["a", "b"], A.WORD_EMBEDDINGS, "average", "m").first()["m"]
    assert out is None
    empty = V.with_combined(df, ["e", "z"], A.WORD_EMBEDDINGS, "average", "m").first()["m"]
    assert empty == []
    with pytest.raises(Exception):
        WordEmbeddingsAggregator(inputCols=["a", "b"], outputCol="m").transform(df).collect()


def test_stages_save_and_load(spark, scratch_dir):
    stages = [
        CamelCaseTokenizer(inputCols=["token"], outputCol="pieces", disableNumbers=True),
        PunctuationCleaner(inputCols=["token"], outputCol="clean").setExceptions(["?"]).addExceptions(["!"]),
        WordEmbeddingsAggregator(inputCols=["a", "b"], outputCol="w", aggregator="max"),
        SentenceEmbeddingsAggregator(inputCols=["s"], outputCol="m", aggregator="MIN"),
    ]
    model = Pipeline(stages=stages).fit(spark.range(1))
    path = f"{scratch_dir}/model"
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path).stages
    assert loaded[0].getDisableNumbers() is True
    assert loaded[1].getExceptions() == ["!", "?"]
    assert loaded[2].getAggregator() == "max"
    assert loaded[3].getAggregator() == "min"
    assert [s.getInputCols() for s in loaded] == [s.getInputCols() for s in stages]


def test_fused_nan_rules():
    a = np.array([[np.nan, 1.0, np.nan]], np.float32)
    b = np.array([[2.0, np.nan]], np.float32)
    assert np.isnan(V.combine_matrices([a, b], "max")[0, :2]).all()
    assert V.combine_matrices([a, b], "max")[0, 2] != V.combine_matrices([a, b], "max")[0, 2]
    assert V.combine_matrices([a, b], "min")[0, :2].tolist() == [2.0, 1.0]

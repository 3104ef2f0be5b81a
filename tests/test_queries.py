"""Queries against independent formulations of what they return."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import configs, jobs, texts, tokens, vectors


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_pieces_select_their_text(spark, sf001):
    pieces = jobs.text_to_subtokens(spark, sf001)
    raw = texts.raw_texts(spark, sf001, ["text"])
    joined = pieces.join(raw, "text_id")
    bad = joined.where(F.expr("substring(text, begin_pos + 1, end_pos - begin_pos + 1) != piece"))
    assert bad.count() == 0
    toks = texts.tokenize_by_sentence(spark, sf001)
    glued = pieces.groupBy("text_id", "parent").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "piece"))), lambda s: s["piece"]), "").alias("t")
    )
    want = toks.select("text_id", F.col("pos").alias("parent"), F.col("token").alias("t"))
    assert _rows(glued) == _rows(want.join(glued.select("text_id", "parent"), ["text_id", "parent"]), ["text_id", "parent", "t"])


def test_sentences_and_tokens_select_their_text(spark, sf001):
    raw = texts.raw_texts(spark, sf001, ["text"])
    for df, col in [(texts.split_sentences(spark, sf001), "sentence"), (texts.tokenize(spark, sf001), "token")]:
        bad = df.join(raw, "text_id").where(F.expr(f"substring(text, begin_pos + 1, end_pos - begin_pos + 1) != {col}"))
        assert bad.count() == 0


def test_token_pack_round_trip(spark, sf001):
    table = tokens.token_table(spark, sf001)
    packed = tokens.token_pack(spark, sf001)
    unpacked = packed.select("doc_id", F.posexplode("tokens").alias("pos", "t")).select(
        "doc_id", F.col("pos").cast("int"), "t.result", "t.begin", "t.end"
    )
    assert _rows(unpacked) == _rows(table, ["doc_id", "pos", "token", "begin_pos", "end_pos"])
    assert packed.count() == tokens.token_docs(spark, sf001).count()
    assert packed.where(F.col("tokens").isNull()).count() == 0


def test_column_forms_equal_row_forms(spark, sf001):
    col = tokens.camel_split_column(spark, sf001).select("doc_id", F.posexplode("pieces").alias("pos", "a"))
    got = col.select("doc_id", F.col("pos").cast("int"), "a.result", "a.begin", "a.end", F.col("a.metadata")["token"].cast("int"))
    assert _rows(got) == _rows(tokens.camel_split(spark, sf001))
    col = tokens.punct_clean_column(spark, sf001).select("doc_id", F.posexplode("cleaned").alias("pos", "a"))
    got = col.select("doc_id", F.col("pos").cast("int"), "a.result", "a.begin", "a.end", F.col("a.metadata")["sentence"])
    assert _rows(got) == _rows(tokens.punct_clean(spark, sf001))


def test_annotation_counts_agree(spark, sf001):
    counts = {r["doc_id"]: r for r in tokens.annotation_counts(spark, sf001).collect()}
    clean = dict(tokens.punct_clean(spark, sf001).groupBy("doc_id").count().collect())
    pieces = dict(tokens.camel_split(spark, sf001).groupBy("doc_id").count().collect())
    for doc, r in counts.items():
        assert r["n_clean"] == clean.get(doc, 0)
        assert r["n_pieces"] == pieces.get(doc, 0)
        assert r["n_clean"] <= r["n_all"]


def test_combine_job_equals_query(spark, sf001):
    job = jobs.word_vectors_combine_job(spark, sf001)
    query = vectors.word_vectors_avg(spark, sf001)
    cols = ["doc_id", "pos", "begin_pos", "end_pos", "token"]
    assert _rows(job, cols) == _rows(query, cols)


def test_incremental_equals_one_shot(spark, sf001):
    inc = jobs.subtoken_table_incremental(spark, sf001)
    one = jobs.text_to_subtokens(spark, sf001)
    assert _rows(inc) == _rows(one, inc.columns)


def test_embed_tokens_laws(spark, sf001):
    emb = jobs.embed_tokens(spark, sf001)
    toks = texts.tokenize(spark, sf001)
    joined = emb.alias("e").join(toks.alias("t"), ["text_id", "pos"], "full")
    assert joined.where(F.col("e.vector").isNull() | F.col("t.token").isNull()).count() == 0
    assert joined.where(
        (F.col("e.begin_pos") != F.col("t.begin_pos"))
        | (F.col("e.end_pos") != F.col("t.end_pos"))
        | (F.lower(F.col("e.token")) != F.lower(F.col("t.token")))
    ).count() == 0
    assert emb.select(F.size("vector").alias("w")).distinct().count() == 1

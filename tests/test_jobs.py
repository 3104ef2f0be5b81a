"""Jobs, settings and identifier queries on small built tables with known results."""

import datetime as dt
import glob
import os

import numpy as np
import pyarrow as pa
import pytest
from tessera.plans import agreement, configs, identifiers, jobs, texts
from tessera.sources.tables import SCHEMAS

DAY = dt.datetime(2026, 3, 1, 8, 0, 0)
ENCODER = ("neighbour_encoder.NeighbourEncoder", {})


def _table(spark, rows, folder, name, mode="append"):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode(mode).parquet(f"{folder}/{name}.parquet")


def _text(key, text, hours):
    """A made-up text row that arrives some hours into the first day."""
    at = DAY + dt.timedelta(hours=hours)
    return (key, "s", "code", "en", text, at, at)


def test_a_day_merged_before_it_is_over_is_completed_later(spark, scratch_dir):
    root, store = f"{scratch_dir}/in", f"{scratch_dir}/store"
    _table(spark, [_text(1, "getUser", 0), _text(2, "oldName", 1), _text(3, None, 1)], root, "texts")
    assert jobs.subtoken_table_incremental_job(spark, root, store).count() == 4
    # The afternoon brings a new text, a copy, and another version of text 2.
    _table(spark, [_text(4, "parseBody", 5), _text(1, "getUser", 6), _text(2, "new", 6)], root, "texts")
    for _ in range(2):
        table = jobs.subtoken_table_incremental_job(spark, root, store)
        got = sorted((r["text_id"], r["pos"], r["piece"]) for r in table.collect())
        assert got == [(1, 0, "get"), (1, 1, "User"), (2, 0, "new"), (4, 0, "parse"), (4, 1, "Body")]
    assert len(os.listdir(f"{store}/texts")) == 2


def test_folded_merges_give_the_same_table(spark, scratch_dir):
    root, store = f"{scratch_dir}/in", f"{scratch_dir}/store"
    # Made-up deliveries: every day a new text and another version of text 0; the last one is blank.
    days = [[_text(0, text, 24 * n), _text(n, f"dayNumber{n}", 24 * n)] for n, text in enumerate(["a", "bC", "dEf", "g", " "]) if n]
    for rows in days:
        _table(spark, rows, root, "texts")
        table = jobs.subtoken_table_incremental_job(spark, root, store, merges_held=2)
        whole = jobs.merged_pieces(spark, store)
        last = {r["text_id"]: r["text"] for r in spark.read.parquet(f"{root}/texts.parquet").orderBy("ingested_at").collect()}
        want = spark.createDataFrame(list(last.items()), "text_id bigint, text string").where("trim(text) != ''")
        want = sorted(jobs.subtokens_of(jobs.subtoken_pipeline().fit(want), want).collect())
        assert sorted(table.collect()) == sorted(whole.collect()) == want
    folds = sorted(os.listdir(f"{store}/folds"))
    assert len(folds) == 3 and len(jobs._committed_merges(spark, jobs._current(spark, store))) == 1
    # A fold that was interrupted before its pieces were complete does not count.
    os.makedirs(f"{store}/folds/99999999-broken/pieces/{jobs.FOLDED}")
    assert jobs._current(spark, store).endswith(folds[-1])
    assert jobs.days_to_merge(spark, root, store) == []


def test_texts_go_to_python_in_small_batches(spark, scratch_dir):
    _table(spark, [_text(n, "getUser", 0) for n in range(2500)], scratch_dir, "texts")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    rows = texts.raw_texts(spark, scratch_dir, ["text"]).coalesce(1)
    sizes = rows.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long")
    found = [r.n for r in sizes.collect()]
    assert sum(found) == 2500 and max(found) <= 1000


@pytest.mark.parametrize("job", [jobs.text_to_word_ensemble_job, jobs.embed_long_texts_job])
def test_vectors_of_recurring_words_take_little_space(spark, scratch_dir, job):
    words = " ".join(f"word{n % 400}" for n in range(2400))
    _table(spark, [_text(1, words, 0)], f"{scratch_dir}/in", "texts")
    table = job(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert table.selectExpr("sum(size(vector))").first()[0] == 2400 * 768
    assert sum(os.path.getsize(f) for f in glob.glob(f"{scratch_dir}/out/*.parquet")) < 2400 * 768 * 4 / 3


@pytest.mark.parametrize(
    ("setting", "valid"),
    [
        (("punctuation_cleaner", ["t"], "o", None, None, None, None, None), True),
        (("punctuation_cleaner", ["t"], "o", [".", "\\n", "."], ["x"], [], None, None), True),
        (("punctuation_cleaner", ["t"], "o", ["ab"], None, None, None, None), False),
        (("punctuation_cleaner", ["t"], "o", None, [""], None, None, None), False),
        (("punctuation_cleaner", ["t"], "o", None, None, [None], None, None), False),
        (("camel_case", ["t"], "o", ["ab"], None, None, None, "sum"), True),
        (("camel_case", [], "o", None, None, None, True, None), False),
        (("camel_case", None, "o", None, None, None, True, None), False),
        (("stemmer", ["t"], "o", None, None, None, None, None), False),
        (("word_aggregator", ["t"], "o", None, None, None, None, " MAX "), True),
        (("sentence_aggregator", ["t"], "o", None, None, None, None, None), True),
        (("sentence_aggregator", ["t"], "o", None, None, None, None, "sum"), False),
    ],
)
def test_settings_rules(spark, setting, valid):
    row = spark.createDataFrame([(1, *setting)], SCHEMAS["stage_configs"]).select("*", configs.failed_rule().alias("reason")).first()
    assert (row["reason"] is None) == valid
    if valid:
        configs.build_stage(row)


def test_index_holds_the_first_delivery_only(spark, scratch_dir):
    later = DAY + dt.timedelta(days=1)
    # Made-up deliveries: text 1 comes twice, text 2 first without a text.
    rows = [(1, 1, "s", "Orbit orbitMap", DAY), (2, 1, "s", "other", later), (4, 2, "s", "late", DAY), (3, 2, "s", None, DAY)]
    _table(spark, rows, scratch_dir, "text_feed")
    got = sorted(tuple(r) for r in identifiers.subtoken_text_index(spark, scratch_dir).collect())
    assert got == [("map", 1, 1, [11]), ("orbit", 1, 2, [0, 6])]


def test_spellings_of_one_name(spark):
    rows = [(1, "parseBody(parseBody, x)"), (2, "PARSE_BODY = _parse_body; loneName"), (3, None), (4, "parse 12 __")]
    got = sorted(tuple(r) for r in identifiers.spellings(spark.createDataFrame(rows, "text_id long, text string")).collect())
    assert got == [("parse body", "PARSE_BODY", 1, 1), ("parse body", "_parse_body", 1, 1), ("parse body", "parseBody", 2, 1)]


def test_agreement_matches_the_formula(spark):
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(40, 3)), rng.normal(size=(40, 2))
    rows = [(a.tolist(), b.tolist(), (2 * a).tolist()) for a, b in zip(x, y)] + [([float("nan")] * 3, [0.0] * 2, [0.0] * 3)]
    widths = {"a": 3, "b": 2, "c": 3}
    schema = "a array<double>, b array<double>, c array<double>"
    got = {(r[0], r[1]): r[2:] for r in agreement.agreement(spark.createDataFrame(rows, schema), widths).collect()}
    x, y = x - x.mean(axis=0), y - y.mean(axis=0)
    want = np.linalg.norm(x.T @ y) ** 2 / np.linalg.norm(x.T @ x) / np.linalg.norm(y.T @ y)
    assert got["a", "b"] == pytest.approx((40, want))
    assert got["a", "c"] == pytest.approx((40, 1.0))
    empty = agreement.agreement(spark.createDataFrame([], schema), widths).collect()
    assert [tuple(r)[2:] for r in empty] == [(0, None)] * 3


def test_long_runs_of_digits_are_no_identifiers(spark):
    # A made-up log line.
    rows = [(1, "9" * 200_000 + " 12_getName3 __ 7 get_name_3"), (2, "12GetName3 get_name_3")]
    texts = spark.createDataFrame(rows, "text_id long, text string")
    found = {r["spelling"] for r in identifiers.spellings(texts).collect()}
    assert found <= {"12_getName3", "12GetName3", "get_name_3"} and found

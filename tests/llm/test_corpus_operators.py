"""The corpus operators against brute force and exact round trips, on rows made here."""

import gzip
import hashlib
import os
import pathlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import (
    components,
    decontamination,
    languages,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    shingles,
    token_counts,
    toxicity,
    urls,
    warc,
)
from tessera.llm.tables import keep

SYLLABLES = "ra te mi lo ku sen dar vil pon gas".split()


def prose(seed, words):
    """Invented text, the same for the same seed."""
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(words))


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


ODD_TEXTS = [None, "", "  ", "a  b \n c", "▁▁x ▁", "<s> </s> <0x0A>", "\0 x\x1dy", "İSTANBUL ΣΑΣ.", "<|endoftext|> a", "字漢字 I'LL 12³", "x" * 3000, "word ", "a\n ", " ", "ABİ.", "İ!"]


def documents(spark, texts):
    rows = [(n, text, "en", "s", 0) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    file = tokenizer("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = [*ODD_TEXTS, prose(1, 400)]
    got = documents(spark, texts).select("doc_id", token_counts.token_count(F.col("text"), file).alias("n")).collect()
    assert {r.doc_id: r.n for r in got} == {n: len(model.encode(t or "")) for n, t in enumerate(texts)}


def test_packed_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    file = tokenizer("word_bpe_49k.json")
    model = Tokenizer.from_file(file)
    texts = [*ODD_TEXTS, prose(2, 90), "Rate, Mi! lo."]
    pieces = packing.document_pieces(documents(spark, texts), file, capacity=50, with_ids=True)
    packed = packing.pack_pieces(pieces, capacity=50).collect()
    ids = {n: [] for n in range(len(texts))}
    for row in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(ids[row.doc_id])
        ids[row.doc_id] += row.token_ids
    assert ids == {n: model.encode(t or "", add_special_tokens=False).ids + [1] for n, t in enumerate(texts)}
    filled = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 50
    assert packing.pack_pieces(pieces.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_packing_holds_everything_once(seed):
    r = random.Random(seed)
    sizes = [r.randint(1, r.choice([3, 60, 100])) for _ in range(300)]
    bins = packing.pack(sizes, 100)
    assert sorted(i for b in bins for i in b) == list(range(300))
    assert all(sum(sizes[i] for i in b) <= 100 for b in bins)
    assert len(bins) <= len(packing.best_fit(list(range(300)), sizes, 100))


def test_near_duplicates_equal_brute_force(spark):
    base = prose(3, 200).split()
    texts = [None, "", "one two", "ONE  two", "one two three"]
    for n in range(30):
        r = random.Random(n)
        copy = list(base)
        for _ in range(r.randint(0, 9)):
            copy[r.randrange(200)] = f"new{r.random()}"
        texts.append(" ".join(copy))
    texts += [texts[7], prose(4, 50)]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(texts)))

    def root(n):
        return n if parent[n] == n else root(parent[n])

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        n: (len(sets[n]), root(n), root(n) == n) for n in range(len(texts))
    }


def repeated_bytes(texts):
    seen = {}
    data = [(t or "").encode() for t in texts]
    for d in data:
        for i in range(len(d) - 199):
            seen[d[i : i + 200]] = seen.get(d[i : i + 200], 0) + 1
    out = []
    for d in data:
        marked = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                marked[i : i + 200] = b"\1" * 200
        out.append(marked)
    return out


@pytest.mark.parametrize("together", [1, 50_000])
def test_repeated_passages_equal_brute_force(spark, together):
    shared = prose(5, 60)
    texts = [None, "", "short", "é" * 500, shared[:199], shared + " end", "start " + shared, prose(6, 100), prose(6, 100)]
    texts += [prose(n, 30) + shared[n : 230 + 3 * n] + prose(n + 50, 30) for n in range(10, 25)]
    spans = {r.doc_id: r.spans for r in repeated_passages.repeated_spans(documents(spark, texts), together).collect()}
    for n, (text, marked) in enumerate(zip(texts, repeated_bytes(texts))):
        data = (text or "").encode()
        rest = repeated_passages.without(data, repeated_passages.merged(spans.get(n), len(data)))
        expected = bytes(b for b, m in zip(data, marked) if not m)
        assert hashlib.sha256(rest).digest() == hashlib.sha256(expected).digest(), n


def test_very_common_anchors_are_compared_without_listing_each_passage(spark, monkeypatch):
    """Lines that many texts hold, with near copies of long passages around some of them."""
    lefts, rights, copied = [], [], prose(1, 60).encode()
    for n in range(300):
        left, right = prose(n + 100, 40).encode()[:150], prose(n + 500, 40).encode()[:150]
        if n % 3 == 0:
            left, right = copied[:150], copied[150 : 150 + n % 150] + right[n % 150 :]
        elif n % 3 == 1:
            left = copied[: n % 90] + left[n % 90 : 60 + n % 90]
        lefts.append(left)
        rights.append(right)
    rows = [(1, n, bytearray(left), bytearray(right)) for n, (left, right) in enumerate(zip(lefts, rights))]
    written = []

    def kept(df, job):
        table = keep(df, job)
        written.append(table.count())
        return table

    monkeypatch.setattr(repeated_passages, "keep", kept)
    surroundings = spark.createDataFrame(rows, "anchor long, around long, left binary, right binary")
    found = repeated_passages._halved_extents(surroundings, 40).groupBy("around").agg(F.max("left"), F.max("right"))
    expected = {n: extent for n, extent in enumerate(repeated_passages.extents(lefts, rights)) if extent[0] >= 0}
    assert {row[0]: (row[1], row[2]) for row in found.collect()} == expected
    # Each has up to 151 passages.
    assert len(expected) >= 100 and max(written) <= 3 * len(rows)


def test_languages_are_told_apart_and_noise_is_rejected(spark):
    other = str.maketrans("raeiou", "zyqwxj")
    rows = [(n, prose(n, 60), "aa") for n in range(40)] + [(n, prose(n, 60).translate(other), "bb") for n in range(40, 80)]
    table = spark.createDataFrame([*rows, (80, None, "aa"), (81, "12 %", None)], "doc_id long, text string, lang string")
    model = languages.train(table.where("doc_id % 4 != 0"))
    tried = table.where("doc_id % 4 = 0 or doc_id = 81").withColumn("score", F.lit("clash"))
    for row in languages.identify(tried, model).collect():
        assert row.lang_pred == ("und" if row.text is None or row.doc_id == 81 else row.lang)
        assert 0 <= row.score <= 1
    assert model.judge("ЖЖЖ ШШШ ЩЩЩ ЪЪЪ ЫЫЫ ЬЬЬ")[3]
    assert languages.train(table.limit(0)).judge("text")[0] == "und"
    assert model.judge("½ ② x³"[:3])[0] == "und"
    fitting = languages.in_known_language(tried, model)
    assert fitting.columns == tried.columns
    rejected = {row.doc_id for row in languages.identify(tried, model).where("rejected").collect()}
    assert {row.doc_id for row in fitting.collect()} == {row.doc_id for row in tried.collect()} - rejected


def test_misspelled_terms_are_found_and_quotation_weighs_less():
    lexicon = toxicity.Lexicon({"grumblefish": (0.9, 0.8), "zog": (0.9, 0.9)})
    assert lexicon.match("grumblefish") == 0.9
    assert lexicon.match("grumbelfish") == lexicon.match("grumblfishh") == 0.8
    assert lexicon.match("grumble") == lexicon.match("zig") == lexicon.match("") == 0
    direct = toxicity.toxicity("you grumblefish", lexicon, 0.02)[0]
    told = toxicity.toxicity('they wrote "grumblefish" here', lexicon, 0.02)[0]
    assert 0.02 < told < direct
    assert toxicity.toxicity(None, lexicon, 0.02) == (pytest.approx(0.02), 0)


def test_url_verdicts_follow_aliases(spark):
    # Pages made up for this test.
    rows = [
        (1, "http://a.net/x", '<link rel="canonical" href="http://b.com/de/1">'),
        (2, "http://b.com/de/1?utm_source=f", None),
        (3, "http://c.net/", '<meta http-equiv="refresh" content="0; url=http://a.net/x">'),
        (4, None, None),
        (5, "no scheme", ""),
        (6, "http://WWW.Example.org/es/1#x", ""),
        (7, "http://notexample.org", ""),
    ]
    got = {r.page_id: r for r in urls.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {n: r.verdict for n, r in got.items()} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "block", 7: "allow"}
    assert (got[6].host, got[6].path, got[6].rule) == ("www.example.org", "/es/1", "example.org/es/")
    assert (got[4].host, got[5].host, got[7].path, got[7].rule) == ("", "", "", None)


def test_components(spark):
    edges = [(1, 2), (2, 3), (9, 3), (5, 6), (7, 7), (None, 4), (1, 2)] + [(n, n + 1) for n in range(20, 60)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {1: 1, 2: 1, 3: 1, 9: 1, 5: 5, 6: 5, 7: 7} | {n: 20 for n in range(20, 61)}
    assert {r.node: r.component for r in got} == expected and len(got) == len(expected)


def test_quality_counts_and_outliers(spark):
    texts = [prose(n, 80 + n % 40) for n in range(300)]
    texts += [None, "few words", "ra te mi lo ku " * 10, " ".join(f"{w}###" for w in prose(1, 90).split())]
    got = {r.doc_id: r for r in quality.judge_quality(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert all(got[n].kept and got[n].n_repeat_words == 0 for n in range(300))
    assert not any(got[n].kept for n in range(300, 304))
    assert (got[300].n_words, got[302].n_repeat_words, got[303].n_symbols, got[303].base_failed) == (0, 50, 270, False)


def test_toxic_terms_are_learned_from_labelled_texts(spark):
    # Texts and the word "zogwort" are made up; every fifth document is toxic, and one text repeats.
    texts = [f"{prose(n, 20)} {'zogwort' if n % 5 == 0 else ''}" for n in range(200)] + [f"{prose(0, 20)} zogwort"] * 50
    table = documents(spark, [*texts, None, ""])
    labels = table.selectExpr("doc_id", "cast(text like '%zogwort%' as int) as toxic").where("doc_id != 5")
    assert toxicity.labelled_texts(table, labels).count() == 200
    lexicon, base = toxicity.learn(table, labels)
    assert set(lexicon.exact) == {"zogwort"}
    scores = {row.doc_id: row.score for row in toxicity.score(table, lexicon, base).collect()}
    assert scores[5] > 0.9 and [scores[1], scores[250], scores[251]] == pytest.approx([base] * 3)
    assert toxicity.learn(table, labels.limit(0))[0].exact == {}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_misspellings_are_those_within_the_edit_distance():
    r = random.Random(3)
    terms = {"".join(r.choices("abc", k=r.randint(3, 11))): (0.9, 0.8) for _ in range(30)}
    lexicon = toxicity.Lexicon(terms)
    for _ in range(2000):
        word = "".join(r.choices("abc", k=r.randint(1, 12)))
        distances = {term: edit_distance(word, term) for term in terms}
        near = {term: d for term, d in distances.items() if d <= toxicity.edits_allowed(term)}
        found = lexicon.closest(word)
        assert (found is None) == (not near) and (found is None or near[found] == min(near.values()))


def test_reworded_benchmark_items_are_found(spark):
    # Questions made up for this test.
    item = "a train leaves the old station at 40 km per hour and needs 3 hours to reach the coast how far is it"
    other = item.replace("40", "55").replace("3 ", "7 ")
    mixed = "a sum of 4 and 4 apples and 4 pears gives how many fruits in the basket of the farmer"
    texts = [f"{prose(1, 33)} {item} {prose(2, 9)}", f"{prose(3, 7)} {other}", prose(4, 80), None, "", mixed.replace("4 pears", "5 pears")]
    items = spark.createDataFrame([(1, item), (2, mixed), (3, None), (4, "two words")], "item_id long, text string")
    got = decontamination.contaminated(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.exact) for r in got} == {(0, 1, True), (1, 1, False)}


def test_archives_round_trip_and_survive_damage(spark, scratch_dir):
    rows = [(3, "http://a/", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b/\r\nx", None), (4, "", ""), (5, "c", "WARC/1.1\r\n\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch_dir}/archives")
    got = {r.page_id: r for r in warc.read_archives(spark, f"{scratch_dir}/archives").collect()}
    assert {n: (r.record_type, r.refers_to, r.problem) for n, r in got.items()} == {
        1: ("response", None, None),
        2: ("response", None, None),
        3: ("revisit", 1, None),
        4: ("revisit", 2, None),
        5: ("response", None, None),
    }
    assert bytes(got[1].payload) == "<p>é</p>".encode() and bytes(got[5].payload) == b"WARC/1.1\r\n\r\n\r\n"
    # Deliberately corrupted: the second of three records loses a byte.
    parts = [warc.record_bytes(n, "u", b"payload", warc.payload_digest(b"payload"), None, 7) + b"\r\n\r\n" for n in range(3)]
    data = parts[0] + parts[1][:-8] + parts[1][-7:] + parts[2]
    found = list(warc.salvage(data))
    assert [bool(problem) for _, _, problem, _ in found] == [False, True, False]
    assert sum(size for _, size, _, _ in found) == len(data)
    # The same in compressed form, with a member damaged.
    members = [gzip.compress(part) for part in parts]
    members[1] = members[1][:20] + b"\xff" * 30 + members[1][50:]
    unpacked, lost = warc.unpack(b"".join(members))
    assert lost and [f["WARC-Page"] for _, _, problem, f in warc.salvage(unpacked) if not problem] == ["<urn:page:0>", "<urn:page:2>"]


def test_a_damaged_byte_loses_one_archived_page(spark, scratch_dir):
    rows = [(n, f"http://a/{n}", prose(n, 300)) for n in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, f"{scratch_dir}/archives")
    files = [p for p in pathlib.Path(scratch_dir, "archives").iterdir() if p.name.startswith("part-")]
    whole = {p: p.read_bytes() for p in files}
    assert all(gzip.decompress(data).count(b"WARC/1.1") for data in whole.values())
    held = lambda data: {f["WARC-Page"] for _, _, problem, f in warc.salvage(warc.unpack(data)[0]) if not problem}
    for data in whole.values():
        # Deliberately corrupted: one byte at a time, spread over the file.
        for at in range(0, len(data), len(data) // 50):
            damaged = data[:at] + bytes([data[at] ^ 0x55]) + data[at + 1 :]
            assert len(held(damaged)) >= len(held(data)) - 1


def test_the_corpus_keeps_one_of_two_texts_that_agree_to_four_fifths(spark):
    changed = prose(1, 200).split()
    for n in (40, 80, 120, 160):
        changed[n] = "other"
    # 176 of 216 different five-word shingles stand in both.
    table = documents(spark, [prose(1, 200), " ".join(changed), prose(2, 200)])
    assert {r.doc_id for r in corpus_pipeline.one_of_each_group(spark, table, "").collect()} == {0, 2}


def test_training_sequences_hold_every_token(spark):
    from tokenizers import Tokenizer

    file = tokenizer("word_bpe_49k.json")
    model = Tokenizer.from_file(file)
    texts = [prose(n, 20 + 9 * n) for n in range(12)]
    table = documents(spark, texts)
    packed = packing.pack_documents(table.unionByName(table.where("doc_id = 3")), file, capacity=100)
    sequences = [r.token_ids for r in packing.packed_sequences(packed).collect()]
    assert max(map(len, sequences)) <= 100
    expected = [i for t in [*texts, texts[3]] for i in [*model.encode(t, add_special_tokens=False).ids, 1]]
    assert sorted(i for s in sequences for i in s) == sorted(expected)


def test_short_and_numeric_benchmark_items_are_found_at_every_place(spark):
    # Questions made up for this test.
    items = ["Which river crosses the old town?", "Next in 2, 4, 8, 16, 32, 64?", "Who painted it?"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{prose(n, 5 + n)} {item} {prose(n + 50, 9)}" for item in items for n in range(4)]
    texts += [prose(7, 40), "Next in 3, 5, 7, 11, 13, 17?", "who painted"]
    got = decontamination.contaminated(documents(spark, texts), table).collect()
    assert {(r.doc_id, r.item_id, r.exact) for r in got} == {(4 * i + n, i, True) for i in range(3) for n in range(4)}


def test_quality_outliers_of_rare_sources_and_small_tables_are_found(spark):
    # Noise made up for this test.
    noise = " ".join(f"{w}###" for w in prose(1, 90).split())
    usual = [(n, prose(n, 80 + n % 40), "en", "s") for n in range(100)]
    rare = [(100, prose(100, 90), "en", "rare"), (101, noise, "en", "rare"), (102, prose(102, 90), None, "s"), (103, noise, None, None)]
    for rows in (usual + rare, usual[:20] + rare):
        table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
        got = quality.judge_quality(table).collect()
        assert len(got) == len(rows)
        assert {r.doc_id for r in got if not r.kept} == {101, 103}


def test_rare_letter_sequences_stay_in_the_language_model(spark):
    text = (prose(1, 1000) + " ") * 250 + "qxzj"
    model = languages.train(spark.createDataFrame([("aa", text)], "lang string, text string"))
    assert languages.grams("qxzj")[-1] in model.keys[-1]


def test_labelled_texts_without_letters_do_not_stop_the_training(spark):
    rows = [("aa", prose(n, 60)) for n in range(40)] + [("aa", "12 %"), ("aa", ""), ("bb", "...")]
    rows += [("und", f"{n} + {n}") for n in range(60)]
    model = languages.train(spark.createDataFrame(rows, "lang string, text string"))
    assert model.languages == ["aa"]
    assert model.judge(prose(99, 60))[0] == "aa"


def test_the_corpus_is_prepared_from_labelled_texts_without_letters_too(spark):
    texts = [prose(n, 60) for n in range(60)] + ["12 %", "", "...", None] * 10
    docs = documents(spark, texts).withColumn("lang", F.lit("aa"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert {row.doc_id for row in kept.collect()} == set(range(60))


def test_a_large_alphabet_does_not_let_noise_pass(spark):
    # Noise and a language of 4000 letters, made up for this test.
    r = random.Random(1)
    rows = [("aa", prose(n, 60)) for n in range(60)]
    rows += [("zz", "".join(chr(0x4E00 + r.randrange(4000)) for _ in range(400))) for _ in range(60)]
    model = languages.train(spark.createDataFrame(rows, "lang string, text string"))
    assert model.judge("".join(r.choices("abcdefghijklmnopqrstuvwxyz    ", k=500)))[3]
    assert not model.judge(prose(99, 60))[3]


def test_digests_never_differ_more_than_their_sets():
    rng = np.random.default_rng(5)
    for size in (0, 1, 30, 3000, 40_000):
        shared, a, b = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (size, size // 8, size // 5))
        left, right = np.unique(np.r_[shared, a]), np.unique(np.r_[shared, b])
        bits = sum(int(x).bit_count() for x in shingles.parity_digest(left) ^ shingles.parity_digest(right))
        assert bits <= len(np.setxor1d(left, right))
        assert size == 0 or bits > 0 or len(np.setxor1d(left, right)) == 0


def test_many_texts_just_below_the_threshold_stay_apart(spark, monkeypatch):
    # Made-up variants of one text: each pair agrees to about 70 %, but for two that agree to more.
    rng = np.random.default_rng(8)
    base = [f"word{i}" for i in range(400)]
    texts = []
    for _ in range(120):
        words = list(base)
        for at in rng.choice(400, 8, replace=False):
            words[at] = f"other{rng.integers(3)}"
        texts.append(" ".join(words))
    texts.append(texts[7] + " end")
    compared, confirmed = [], near_duplicates._confirmed

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return confirmed(pairs, sets, percent)

    monkeypatch.setattr(near_duplicates, "_confirmed", counted)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    sets = [shingles.shingle_set(t) for t in texts]
    linked = [(a, b) for a in range(121) for b in range(a) if shingles.similar(sets[a], sets[b], 85)]
    component = list(range(121))
    for _ in component:
        for a, b in linked:
            component[a] = component[b] = min(component[a], component[b])
    ids = sorted(got)
    assert [got[i] for i in ids] == [ids[c] for c in component]
    assert compared[1] < 120 * 119 / 2 / 10

"""Ranked search, pair-index encoding and tokenizer alignment against plain versions.

All texts are made up for these tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import pair_encoding, ranked_search, token_alignment

SYLLABLES = "ra te mi lo ku sen dar vil pon gas".split()
ODD_TEXTS = [
    None, "", " ", "  ", "word ", "a\n ", "a  b \n c", "▁▁x ▁", "<s> </s> <0x0A>", "\0 x\x1dy", "İSTANBUL ΣΑΣ. ABİ. İ!",
    "<|endoftext|> a<|startoftext|>b", "字漢字 I'LL don'T 12³ ½", "x" * 3000, "aaaaaaa", "é ́x",
]


def prose(seed, words):
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(words))


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def documents(spark, texts):
    """Rows with further columns whose names the operators use themselves."""
    rows = [(n, text, 1, 2.0, "x") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, rank int, score double, pairs string")


def test_pair_index_encodes_and_decodes_as_the_library(spark):
    from tokenizers import Tokenizer

    file = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    r = random.Random(1)
    noise = ["".join(r.choices("abcİIéßΣς'.,<|>123 \n\t́‍👍ñ-_字\x1c\x85 ", k=r.randint(1, 40))) for _ in range(3000)]
    texts = [*ODD_TEXTS, *noise, prose(1, 3000)]
    table = documents(spark, texts)
    ids = {n: library.encode(text or "", add_special_tokens=False).ids for n, text in enumerate(texts)}
    encoded = pair_encoding.encode(table, file)
    rows = pair_encoding.decode(encoded, file).collect()
    assert {row.doc_id: row.token_ids for row in rows} == ids
    assert {row.doc_id: row.text for row in rows} == {n: library.decode(own, skip_special_tokens=False) for n, own in ids.items()}
    digests = {row.doc_id: row for row in pair_encoding.round_trip_digests(table, file).collect()}
    for row in rows:
        own = digests[row.doc_id]
        assert own.n_tokens == len(row.token_ids)
        assert own.ids_sha256 == hashlib.sha256(np.array(row.token_ids, "<u4").tobytes()).hexdigest()
        assert own.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_pair_index_takes_long_texts_in_blocks(monkeypatch):
    own = pair_encoding.PairTokenizer(tokenizer("word_bpe_49k.json"))
    text = prose(5, 2000) + "\n" + "x" * 500 + " end"
    [whole] = own.encode([text])
    monkeypatch.setattr(pair_encoding, "BLOCK_CHARS", 100)
    monkeypatch.setattr(pair_encoding, "REMEMBERED_CHARS", 1000)
    assert list(own.encode([text, "", text])) == [whole, b"", whole]


def test_merges_apply_new_pairs_of_lower_rank_first():
    # Rank 0 joins what rank 1 makes with its right neighbour.
    merges = pair_encoding.PairMerges([(3, 1, 4), (1, 2, 3)])
    assert np.frombuffer(merges.merge([[1, 2, 1, 2]])[0], "<i4").tolist() == [4, 2]


def aligned(text, first, second):
    """Tokens of both libraries, groups and links of one text, straight from the definitions."""
    if not text:
        return None
    byte_of = {letter: byte for byte, letter in enumerate(pair_encoding.byte_letters())}
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = second.encode(text)
    a_bytes = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return None
    a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]), np.cumsum([len(x) for x in b_bytes])
    links = Counter(
        (a[i], b[j])
        for i in range(len(a))
        for j in range(len(b))
        if a_ends[i] - len(a_bytes[i]) < b_ends[j] and b_ends[j] - len(b_bytes[j]) < a_ends[i]
    )
    groups, low = [], 0
    for high in sorted(set(a_ends.tolist()) & set(b_ends.tolist())):
        sides = [[str(i) for i, end in zip(ids, ends) if low < end <= high] for ids, ends in ((a, a_ends), (b, b_ends))]
        groups.append("|".join(map(",".join, sides)))
        low = high
    return len(a), len(b), groups, links


def test_alignment_equals_the_definitions(spark, monkeypatch):
    import sentencepiece
    from tokenizers import Tokenizer

    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    texts = [*(t for t in ODD_TEXTS if not t or "<|" not in t), *(prose(n % 20, 30) for n in range(60))]
    own = {n: aligned(text, first, second) for n, text in enumerate(texts)}
    counts = Counter(pair for found in own.values() if found for pair in found[3])
    highest = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    expected = {
        (
            n, a, b, len(groups), links.total(), sum(t for pair, t in links.items() if counts[pair] == highest[pair[0]]),
            sum(t * counts[pair] for pair, t in links.items()), hashlib.sha256(";".join(groups).encode()).hexdigest(),
        )
        for n, found in own.items() if found for a, b, groups, links in [found]
    }
    expected |= {(n, 0, 0, 0, 0, 0, 0, "") for n, found in own.items() if not found}
    # Small runs, so that several levels of merges are needed.
    monkeypatch.setattr(token_alignment, "FAN_IN", 3)
    table = documents(spark, texts).repartition(8)
    assert {tuple(row) for row in token_alignment.align_tokenizers(table, *files).collect()} == expected
    assert token_alignment.align_tokenizers(table.limit(0), *files).collect() == []


def searched(texts, queries, hits):
    """Every document scored for every query."""

    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counts = {n: Counter(terms(text)) for n, text in enumerate(texts) if terms(text)}
    total = sum(c.total() for c in counts.values())
    holders = Counter(term for c in counts.values() for term in c)
    for item, query in queries:
        found = []
        for n, own in counts.items():
            size = 50 + (50 * own.total() * len(counts)) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[t] + 1))) * ((10**9 * own[t]) // (1000 * own[t] + 20 * size))
                for t in set(terms(query))
                if t in own
            )
            if score > 0:
                found.append((-score, n))
        yield from ((item, rank, n, -score) for rank, (score, n) in enumerate(sorted(found)[:hits], 1))


def test_search_equals_scoring_everything(spark, monkeypatch):
    # Many copies make ties; short blocks and segments make many bounds.
    texts = [*ODD_TEXTS, *(prose(n % 150, 5 + n % 40) for n in range(600)), "Ra ra RA ÉTÉ été", "ra,te;mi"]
    queries = [(n, prose(n, 12)) for n in range(40)] + [(40, None), (41, ""), (42, "nowhere"), (43, "Ra été"), (7, "ra te")]
    for setting, value in (("BLOCK_DOCUMENTS", 8), ("QUERY_BLOCK", 25)):
        monkeypatch.setattr(ranked_search, setting, value)
    items = spark.createDataFrame(queries, "item_id long, text string")
    got = ranked_search.ranked_search(documents(spark, texts).repartition(3), items, 10).select("item_id", "rank", "doc_id", "score")
    assert Counter(map(tuple, got.collect())) == Counter(searched(texts, queries, 10))


def test_search_of_empty_tables(spark):
    table = documents(spark, ["some text"])
    items = spark.createDataFrame([(1, "some")], "item_id long, text string")
    assert ranked_search.ranked_search(table.limit(0), items).collect() == []
    assert ranked_search.ranked_search(table, items.limit(0)).collect() == []


def test_search_skips_blocks_below_the_last_hit():
    starts = np.arange(0, 401)
    values = np.r_[np.full(200, 9), np.full(200, 1)]
    terms = np.r_[np.zeros(200, np.int64), np.ones(200, np.int64)]
    segment = ranked_search.Segment(np.arange(400), starts, terms, values, 2, {0: np.array([0, 1]), 1: np.array([0, 1])})
    looked_at = []
    entries = segment._entries
    segment._entries = lambda documents: looked_at.extend(documents) or entries(documents)
    found, scores = segment.search(np.array([0, 1]), 5)
    assert found.tolist() == [0, 1, 2, 3, 4] and set(scores) == {9}
    assert max(looked_at) < 200

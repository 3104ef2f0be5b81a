"""Byte-pair encoding and decoding with an index of pair occurrences.

The words that a batch of texts brings are laid out side by side as symbols.  An
index maps each pair of neighbours that can be merged to all its places.  The
pair with the lowest rank is merged wherever it stands, which moves the pairs
around those places to other entries of the index, until no entry is left.
Words met before keep their tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read

#: Texts of these characters need no normalization but lower case.
_SIMPLE = re.compile("[\t-\r -~À-ÖØ-öø-įı-ȳ]*")
#: How the tokenizer splits such texts, once in lower case.
_SIMPLE_WORDS = re.compile("'(?:[stmd]|re|ve|ll)|[a-zß-öø-ȳ]+|[0-9]|[^\t-\r a-z0-9ß-öø-ȳ]+")
_CHUNK = re.compile("[^\t-\r ]+")
_SPACE = re.compile("[\t-\r ]")
#: Characters in words whose tokens are remembered.
REMEMBERED_CHARS = 4_000_000
#: Characters of texts that are split and merged together.
BLOCK_CHARS = 1 << 20


def blocks(text: str) -> Iterator[str]:
    """Parts of a long text that end before white space, so that no word is cut."""
    start = 0
    while len(text) - start > BLOCK_CHARS:
        space = _SPACE.search(text, start + BLOCK_CHARS)
        if space is None:
            break
        yield text[start : space.start()]
        start = space.start()
    yield text[start:] if start else text


class PairMerges:
    """Merges the symbols of many words at once, by rank.

    ``rules[rank]`` is ``(left, right, merged)``.
    """

    def __init__(self, rules: list[tuple[int, int, int]]):
        self.rules = rules
        self.ranks = {(left, right): rank for rank, (left, right, _) in reversed(list(enumerate(rules)))}

    def merge(self, words: list[list[int]]) -> list[bytes]:
        """The tokens of each word as 32-bit integers: always the lowest rank first, from left to right."""
        symbols = array("i", [-1])
        for word in words:
            symbols.extend(word)
            symbols.append(-1)
        symbols = symbols.tolist()
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        ranks, rules = self.ranks.get, self.rules
        places: dict[int, list[int]] = {}
        for at, rank in enumerate(map(ranks, zip(symbols, symbols[1:]))):
            if rank is not None:
                if rank in places:
                    places[rank].append(at)
                else:
                    places[rank] = [at]
        active = list(places)
        heapify(active)
        while active:
            rank = heappop(active)
            left, right, merged = rules[rank]
            found = places.pop(rank)
            found.sort()
            for n, at in enumerate(found):
                then = after[at]
                if symbols[at] != left or symbols[then] != right:
                    continue  # an earlier merge took one of the two
                symbols[at], symbols[then] = merged, -2
                prior, following = before[at], after[then]
                after[at], before[following] = following, at
                lowest = rank
                for first, new in ((prior, ranks((symbols[prior], merged))), (at, ranks((merged, symbols[following])))):
                    if new is not None:
                        if new in places:
                            places[new].append(first)
                        else:
                            places[new] = [first]
                            heappush(active, new)
                        lowest = min(lowest, new)
                if lowest < rank and n + 1 < len(found):
                    # The new pair comes first; the remaining places wait.
                    places[rank] = found[n + 1 :]
                    heappush(active, rank)
                    break
        # What is left, word by word.
        left = np.array(symbols, "<i4")
        left = left[left != -2]
        ends = np.flatnonzero(left == -1).tolist()
        data = left.tobytes()
        return [data[4 * start + 4 : 4 * end] for start, end in zip(ends, ends[1:])]


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable characters of Latin-1 stand for themselves, the other bytes for
    the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in own else next(others)) for byte in range(256)]


def lower_casing_model(tokenizer, file: str) -> dict:
    """The description of a byte-level model with word ends that lower-cases text,
    drops white space and has no decoder; ``ValueError`` for another kind."""
    described = json.loads(tokenizer.to_str())
    steps = [step["type"] for step in (described["normalizer"] or {}).get("normalizers", [])]
    splits = [step.get("pattern", {}).get("Regex") for step in (described["pre_tokenizer"] or {}).get("pretokenizers", [])]
    words = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    end = described["model"].get("end_of_word_suffix")
    if not end or steps != ["NFC", "Replace", "Lowercase"] or splits != [words, None] or described["decoder"]:
        raise ValueError(f"{file} does not describe a lower-casing byte-level model with word ends")
    return described


class PairTokenizer:
    """Encodes and decodes with the vocabulary and merges of a tokenizer file
    of the kind that ``lower_casing_model`` accepts."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        own = Tokenizer.from_file(file)
        described = lower_casing_model(own, file)
        model, end = described["model"], described["model"]["end_of_word_suffix"]
        self.normalizer, self.splitter = own.normalizer, own.pre_tokenizer[0]
        ids = model["vocab"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.merges = PairMerges([(ids[a], ids[b], ids[a + b]) for a, b in pairs])
        self.inner = [ids[letter] for letter in byte_letters()]
        self.last = [ids[letter + end] for letter in byte_letters()]
        special = {token["content"]: token["id"] for token in described["added_tokens"]}
        self.marks = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.tokens = {number: token.encode() for token, number in (ids | special).items()}
        #: Special tokens count as words; the splitter never makes such a word.
        self.special = {token: number.to_bytes(4, "little") for token, number in special.items()}
        self.known, self.older = dict(self.special), {}
        self.known_size = 0

    def words(self, text: str) -> list[str]:
        """The words of a text and the special tokens that stand in it."""
        if self.marks.search(text):
            found, start = [], 0
            for mark in self.marks.finditer(text):
                found += [*self.words(text[start : mark.start()]), mark[0]]
                start = mark.end()
            return found + self.words(text[start:])
        if _SIMPLE.fullmatch(text):
            return _SIMPLE_WORDS.findall(text.lower())
        found = []
        for chunk in _CHUNK.findall(text):
            if _SIMPLE.fullmatch(chunk):
                found += _SIMPLE_WORDS.findall(chunk.lower())
            else:
                found += [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(chunk))]
        return found

    def _encode_together(self, texts: list[str]) -> list[bytes]:
        """The ids of texts whose unknown words are merged together."""
        split = [self.words(text) for text in texts]
        if self.known_size > REMEMBERED_CHARS:
            # Words in use come back from here; the others go with the next change.
            self.older, self.known, self.known_size = self.known, dict(self.special), 0
        known, older = self.known, self.older
        unknown = set().union(*split).difference(known)
        self.known_size += sum(map(len, unknown))
        known.update((word, older[word]) for word in unknown & older.keys())
        new = [word for word in unknown if word not in known]
        inner, last = self.inner, self.last
        symbols = [[*map(inner.__getitem__, spelled[:-1]), last[spelled[-1]]] for spelled in map(str.encode, new)]
        known.update(zip(new, self.merges.merge(symbols)))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers; none for null and empty texts."""
        held: list[str] = []
        size = 0
        for text in texts:
            if len(text or "") > BLOCK_CHARS:
                yield from self._encode_together(held)
                held, size = [], 0
                yield b"".join(self._encode_together([block])[0] for block in blocks(text))
                continue
            held.append(text or "")
            size += len(held[-1])
            if size > BLOCK_CHARS:
                yield from self._encode_together(held)
                held, size = [], 0
        yield from self._encode_together(held)

    def decode(self, ids: bytes) -> bytes:
        """The text of a token sequence in UTF-8: its tokens with a space between them."""
        return b" ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def pair_tokenizer(file: str) -> PairTokenizer:
    """One tokenizer, made once in each Python worker."""
    return PairTokenizer(file)


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, token_ids`` for each ``doc_id, text`` row, without added tokens.

    Special tokens that stand in a text become their ids.  Null and empty texts
    have no ids.  Repeated rows each get their row; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pair_tokenizer(tokenizer)
        for batch in batches:
            ids = list(own.encode(batch.column(1).to_pylist()))
            offsets = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int64)
            values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(ids))])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "token_ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add the ``text`` of ``token_ids``, special tokens included; null ids give an empty text."""

    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        own = pair_tokenizer(tokenizer)
        return pa.array([own.decode(np.array(row or [], "<u4").tobytes()).decode() for row in ids.to_pylist()], pa.string())

    return encoded.withColumn("text", text_of("token_ids"))


def round_trip_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for each ``doc_id, text`` row.

    Encodes and decodes in one pass, so that neither ids nor texts leave the task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pair_tokenizer(tokenizer)
        for batch in batches:
            rows = [
                (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest())
                for ids in own.encode(batch.column(1).to_pylist())
            ]
            counts, of_ids, of_texts = zip(*rows) if rows else ((), (), ())
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def document_round_trips(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every whole text of ``documents`` and decode it again; see ``round_trip_digests``."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return round_trip_digests(read(spark, folder, "documents"), file)

"""Alignment of two tokenizers and corpus-wide counts of the tokens they pair.

Each text is cut into groups of tokens that cover the same bytes in both
vocabularies.  Tokens whose bytes overlap are linked, and every linked pair of
ids is counted over all documents.

Counting works like an external sort.  Documents are taken in runs of bounded
size.  A run keeps its pairs, with the number of documents that hold each,
sorted by the first tokenizer's id, dealt by it to partitions, and compressed.
The runs of a partition are merged a bounded number at a time until one list is
left, in which the pairs of one id stand together, so that its highest count is
known when they end.  The counts then go back down the same merges to the runs,
where each document gets the sum over its links.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .pair_encoding import byte_letters
from .tables import keep, read

#: Links of different pairs that a run holds; a longer document is a run of its own.
RUN_LINKS = 1_000_000
#: Partitions by the id of the first tokenizer.  Two vocabularies of 50,000 ids
#: have at most 40 million pairs in each.
PARTITIONS = 32
#: Runs that are merged at a time.
FAN_IN = 32
#: A text is cut in front of spaces that follow something else than white space,
#: which no token of either tokenizer crosses.
_PART = re.compile(r"\s*\S+(?:[^\S ]\s*\S+)*(?:[^\S ]\s*\Z)?|\s+")
#: How the first tokenizer splits texts into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Parts whose alignment is remembered.
REMEMBERED_PARTS = 150_000
SPACE = "▁"  # how the second model writes a space
_COUNT_BITS = 40


def pack(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit integers of equal length, compressed."""
    return zstandard.compress(np.stack(columns).astype("<i8").tobytes(), 1)


def unpack(packed: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), "<i8").reshape(columns, -1)


class Aligner:
    """Token groups and linked ids of texts under two tokenizers.

    ``first`` is a byte-level tokenizer file, ``second`` a SentencePiece model
    that puts a space in front of what it encodes.
    """

    def __init__(self, first: str, second: str):
        import sentencepiece
        import tiktoken

        with open(first, encoding="utf-8") as file:
            model = json.load(file)["model"]
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        vocabulary = {bytes(byte_of[letter] for letter in token): number for token, number in model["vocab"].items()}
        merges = [pair if isinstance(pair, str) else " ".join(pair) for pair in model["merges"]]
        if [model["vocab"][pair.replace(" ", "")] for pair in merges] != list(range(256, 256 + len(merges))):
            raise ValueError(f"{first} does not number its tokens in the order of its merges")
        #: Knows no special tokens, so their strings in a text are ordinary text.
        self.first = tiktoken.Encoding(first, pat_str=WORDS, mergeable_ranks=vocabulary, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=second)
        pieces = [self.second.id_to_piece(n) for n in range(self.second.get_piece_size())]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError(f"{second} has pieces with a space behind another character")
        self.first_sizes = {number: len(token) for token, number in vocabulary.items()}
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(n) else piece.replace(SPACE, " ").encode() for n, piece in enumerate(pieces)
        ]
        self.space = [self.second.piece_to_id(SPACE)]
        #: A pair of ids is one number: the first id times this, plus the second.
        self.second_size = len(pieces)
        self.known: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    def align(self, part: str) -> tuple[int, bytes, bytes] | None:
        """Numbers of tokens (the second in the upper half), groups, and linked
        pairs as 64-bit integers of a part that begins with a space; null if the
        tokens do not spell it."""
        ours = self.first.encode_ordinary(part)
        theirs = self.second.encode(part[1:]) if len(part) > 1 else self.space
        spelled = [self.second_bytes[n] for n in theirs]
        if b"".join(spelled) != part.encode():
            return None
        groups, pairs = [], []
        sizes, size = self.first_sizes, self.second_size
        i = j = a_from = b_from = 0
        # How much further one token reaches than the other.
        ahead = sizes[ours[0]] - len(spelled[0])
        while True:
            pairs.append(ours[i] * size + theirs[j])
            if ahead == 0:
                i, j = i + 1, j + 1
                groups.append(f"{','.join(map(str, ours[a_from:i]))}|{','.join(map(str, theirs[b_from:j]))}")
                if i == len(ours):
                    break
                a_from, b_from = i, j
                ahead = sizes[ours[i]] - len(spelled[j])
            elif ahead > 0:
                j += 1
                ahead -= len(spelled[j])
            else:
                i += 1
                ahead += sizes[ours[i]]
        return len(ours) | len(theirs) << 32, ";".join(groups).encode(), array("q", pairs).tobytes()

    def document(self, text: str | None) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """Tokens of both, groups, links, digest of the groups, and the different
        pairs with how often each is linked; all empty if tokens do not spell the text."""
        nothing = (0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64))
        if not text or SPACE in text:
            return nothing
        parts = _PART.findall(" " + text)
        if len(self.known) >= REMEMBERED_PARTS:
            # Parts in use come back from here; the others go with the next change.
            self.older, self.known = self.known, {}
        for part in set(parts).difference(self.known):
            self.known[part] = self.older[part] if part in self.older else self.align(part)
        found = list(map(self.known.__getitem__, parts))
        if None in found:
            return nothing
        sizes, groups, pairs = zip(*found)
        tokens, groups = sum(sizes), b";".join(groups)
        pairs, times = np.unique(np.frombuffer(b"".join(pairs), "<i8"), return_counts=True)
        digest = hashlib.sha256(groups).hexdigest()
        return tokens & 0xFFFFFFFF, tokens >> 32, groups.count(b";") + 1, int(times.sum()), digest, pairs, times


@lru_cache(maxsize=1)
def aligner(first: str, second: str) -> Aligner:
    """The aligner of two tokenizers, made once in each Python worker."""
    return Aligner(first, second)


RUNS = pa.schema(
    [
        ("run", pa.int64()),
        ("size", pa.int64()),
        ("documents", pa.list_(pa.struct([("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string()), ("pairs", pa.int64())]))),
        ("links", pa.binary()),
        ("lists", pa.list_(pa.struct([("part", pa.int32()), ("list", pa.binary())]))),
    ]
)
RUN_SCHEMA = (
    "run long, size long, documents array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string, pairs: long>>, "
    "links binary, lists array<struct<part: int, list: binary>>"
)


def aligned_runs(documents: DataFrame, first: str, second: str) -> DataFrame:
    """Align ``doc_id, text`` rows; one row per run of documents.

    ``lists`` holds the run's different pairs by partition, each list sorted,
    with the number of documents that link them.  ``links`` says for each
    document which of these pairs it links and how often.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(first, second)
        number = TaskContext.get().partitionId() << 32
        rows: list[dict] = []
        links: list[tuple] = []
        held = 0

        def close() -> pa.RecordBatch:
            pairs = np.concatenate([p for p, _ in links])
            part = pairs // own.second_size % PARTITIONS
            # The partition goes in front, so that one sort deals and orders the pairs.
            keys, place, count = np.unique(part << 56 | pairs, return_inverse=True, return_counts=True)
            limits = np.searchsorted(keys, np.arange(PARTITIONS + 1) << 56)
            codes = keys & ((1 << 56) - 1)
            lists = [
                {"part": p, "list": pack(codes[low:high], count[low:high])} for p, (low, high) in enumerate(zip(limits, limits[1:])) if low < high
            ]
            links_of = zstandard.compress(np.stack([place, np.concatenate([t for _, t in links])]).astype("<i4").tobytes(), 1)
            return pa.RecordBatch.from_pylist([{"run": number, "size": len(keys), "documents": rows, "links": links_of, "lists": lists}], RUNS)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n_a, n_b, n_groups, n_links, digest, pairs, times = own.document(text.as_py())
                rows.append({"doc_id": doc_id, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups_sha256": digest, "pairs": len(pairs)})
                links.append((pairs, times))
                held += len(pairs)
                if held >= RUN_LINKS:
                    yield close()
                    rows, links, held, number = [], [], 0, number + 1
        if rows:
            yield close()

    return documents.select("doc_id", "text").mapInArrow(run, RUN_SCHEMA)


def merge_lists(lists: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted lists of pairs, adding up the counts of equal ones."""
    entries = [(codes.astype(object) << _COUNT_BITS | counts).tolist() for codes, counts in (unpack(packed, 2) for packed in lists)]
    codes, counts = [], []
    last = -1
    for entry in heapq.merge(*entries):
        code = entry >> _COUNT_BITS
        if code == last:
            counts[-1] += entry & ((1 << _COUNT_BITS) - 1)
        else:
            codes.append(code)
            counts.append(entry & ((1 << _COUNT_BITS) - 1))
            last = code
    return np.array(codes, np.int64), np.array(counts, np.int64)


def pair_counts(runs: DataFrame, second_size: int) -> DataFrame:
    """``run, part, counts``: for each list of a run, the corpus-wide number of
    documents of its pairs, in its order.  A count is doubled, plus one if no
    pair of the same first id has a higher one."""

    def merger(last: bool):
        def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            codes, counts = merge_lists(rows["list"].tolist())
            if last:
                # Pairs of one first id stand together.
                starts = np.flatnonzero(np.diff(codes // second_size, prepend=-1))
                highest = np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(codes)))
                counts = 2 * counts + (counts == highest)
            return pd.DataFrame({"node": [key[1]], "part": [key[0]], "list": [pack(codes, counts)]})

        return merge

    levels = [runs.select(F.col("run").alias("node"), F.explode("lists").alias("l")).select("node", "l.part", "l.list")]
    nodes, last = runs.count(), False
    while not last:
        nodes = -(-nodes // FAN_IN) or 1
        last = nodes == 1
        levels[-1] = levels[-1].withColumn("parent", F.pmod(F.xxhash64("node"), F.lit(nodes)))
        merged = levels[-1].groupBy("part", "parent").applyInPandas(merger(last), "node long, part int, list binary")
        levels.append(keep(merged, "pair-counts"))

    @F.pandas_udf("binary")
    def look_up(own: pd.Series, merged: pd.Series) -> pd.Series:
        found = []
        for mine, all_ in zip(own, merged):
            codes, (known, counts) = unpack(mine, 2)[0], unpack(all_, 2)
            found.append(pack(codes, counts[np.searchsorted(known, codes)]))
        return pd.Series(found, dtype=object)

    answers = levels.pop()
    for level in reversed(levels):
        above = answers.select("part", F.col("node").alias("parent"), F.col("list").alias("merged"))
        answers = level.join(above, ["part", "parent"]).select("node", "part", look_up("list", "merged").alias("list"))
        if level is not levels[0]:
            answers = keep(answers, "pair-counts")
    return answers.select(F.col("node").alias("run"), "part", F.col("list").alias("counts"))


RESULT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def align_tokenizers(documents: DataFrame, first: str, second: str) -> DataFrame:
    """How two tokenizers divide each ``doc_id, text`` row.

    ``n_a, n_b``: tokens; ``n_groups``: parts whose ends both share; ``n_links``:
    tokens that overlap; ``n_best``: links whose pair stands in as many documents
    as any pair of its first id; ``count_sum``: the documents of all links' pairs,
    added up; ``groups_sha256``: digest of the groups.  Texts that are null, empty
    or not spelled by the tokens have zeros and an empty digest.  Repeated rows
    each count as a document and get their row.
    """
    import sentencepiece

    runs = keep(aligned_runs(documents, first, second), "aligned-runs")
    second_size = sentencepiece.SentencePieceProcessor(model_file=second).get_piece_size()
    counts = pair_counts(runs.where("size > 0"), second_size)
    counts = counts.groupBy("run").agg(F.array_sort(F.collect_list(F.struct("part", "counts")))["counts"].alias("counts"))

    def contribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                documents, links, lists = (batch.column(name)[n].as_py() for name in ("documents", "links", "counts"))
                rows = pd.DataFrame(documents)
                place, times = np.frombuffer(zstandard.decompress(links), "<i4").reshape(2, -1).astype(np.int64)
                count = np.concatenate([unpack(packed, 2)[1] for packed in lists or []] or [np.empty(0, np.int64)])[place]
                until = rows["pairs"].cumsum().to_numpy()
                for name, values in (("n_best", times * (count & 1)), ("count_sum", times * (count >> 1))):
                    sums = np.concatenate([[0], np.cumsum(values)])
                    rows[name] = sums[until] - sums[until - rows["pairs"].to_numpy()]
                yield pa.RecordBatch.from_pandas(rows[[c.split()[0] for c in RESULT_SCHEMA.split(", ")]], preserve_index=False)

    return runs.join(counts, "run", "left").select("documents", "links", "counts").mapInArrow(contribute, RESULT_SCHEMA)


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align a byte-level and a SentencePiece vocabulary over every text of ``documents``."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    first, second = (os.path.join(files, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(read(spark, folder, "documents"), first, second)

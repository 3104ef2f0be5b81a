"""Exact ranked search for a set of queries with blocked posting lists.

Documents are indexed in segments of bounded size.  In a segment, the posting
list of each term is divided into blocks of similar documents.  A block stores,
for every term that a query may ask together with its own, the highest value
that any of its documents reaches.  The sum of these over a query's terms bounds
the score of every document in the block, so a block is skipped only if not even
this sum can enter the query's best results.  Hits of all segments are then
ranked together.

A term is a run of letters, digits and characters beyond ASCII; only A to Z are
lower-cased.  A document's score for a query is the sum over the query's
different terms of ``w * ((10^9 * tf) div (1000 * tf + 20 * m))`` with ``m = 50 +
(50 * n * N) div L`` and ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``,
where ``tf`` counts the term in the document, ``n`` all its terms, ``df`` the
documents that hold the term, ``N`` all documents with terms and ``L`` all terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import keep, read

HITS = 50
#: Queries that are answered in one pass over the documents.
QUERY_BLOCK = 2000
QUERY_TERMS = 100_000
#: Documents, and their postings, that a segment holds at most; it has one document at least.
SEGMENT_DOCUMENTS = 8192
SEGMENT_POSTINGS = 1_000_000
#: Documents that a block of a posting list holds on average.
BLOCK_DOCUMENTS = 128
#: Directions that documents are compared along.
DIRECTIONS = 16
#: Groups that hits of one query are ranked in before they meet.
FIRST_GROUPS = 64

#: Lower-cases A to Z and makes every other ASCII character than letters and digits a space.
_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return (text or "").encode().translate(_TERMS).split()


SEGMENT_SCHEMA = (
    "documents long, total long, doc_ids array<long>, lengths array<long>, starts array<long>, "
    "terms array<int>, counts array<int>, holders array<long>"
)


def segments(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Forward index of ``doc_id, text`` rows, one row per segment.

    For each document with terms of the vocabulary: id, number of all its terms,
    and where its ``terms`` and their ``counts`` start.  ``documents`` and
    ``total`` count all documents with terms and their terms; ``holders`` the
    documents that hold each term of the vocabulary.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.get
        doc_ids, lengths, sizes, found, counts = [], [], [], [], []
        documents = total = postings = 0

        def close() -> pa.RecordBatch:
            flat = np.concatenate([*found, np.empty(0, np.int64)]).astype(np.int32)
            row = [
                documents,
                total,
                doc_ids,
                lengths,
                np.cumsum([0, *sizes]),
                flat,
                np.concatenate([*counts, np.empty(0, np.int64)]).astype(np.int32),
                np.bincount(flat, minlength=len(vocabulary)),
            ]
            kinds = [pa.int64()] * 2 + [pa.list_(pa.int64())] * 3 + [pa.list_(pa.int32())] * 2 + [pa.list_(pa.int64())]
            names = [column.split()[0] for column in SEGMENT_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, kinds)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = terms(text.as_py())
                if not own:
                    continue
                documents += 1
                total += len(own)
                known = np.array([n for n in map(number, own) if n is not None], np.int64)
                if not len(known):
                    continue
                known, times = np.unique(known, return_counts=True)
                doc_ids.append(doc_id)
                lengths.append(len(own))
                sizes.append(len(known))
                found.append(known)
                counts.append(times)
                postings += len(known)
                if len(doc_ids) == SEGMENT_DOCUMENTS or postings >= SEGMENT_POSTINGS:
                    yield close()
                    doc_ids, lengths, sizes, found, counts = [], [], [], [], []
                    documents = total = postings = 0
        if documents:
            yield close()

    return documents.select("doc_id", "text").mapInArrow(build, SEGMENT_SCHEMA)


@dataclass
class Postings:
    """The blocked posting list of one term.

    ``documents`` are grouped by block, block ``b`` from ``starts[b]`` on.
    ``highest[b]`` is the summary of block ``b``, one number for each of ``columns``.
    """

    documents: np.ndarray
    starts: np.ndarray
    columns: np.ndarray
    highest: np.ndarray


class Segment:
    """A searchable part of the corpus.

    ``starts, terms, values``: what each term is worth in each document.
    ``together``: for each term the sorted terms that queries ask with it, itself included.
    """

    def __init__(self, doc_ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, size: int, together: dict[int, np.ndarray]):
        self.doc_ids, self.starts, self.terms, self.values = doc_ids, starts, terms, values
        self.asked = np.zeros(size, np.int64)
        # Similar documents point in similar directions.
        ways = np.random.default_rng(1).standard_normal((size, DIRECTIONS), dtype=np.float32)
        sketch = np.add.reduceat(ways[terms] * np.sqrt(values, dtype=np.float32)[:, None], starts[:-1], axis=0)
        sketch /= np.linalg.norm(sketch, axis=1, keepdims=True) + 1e-9
        holder = np.repeat(np.arange(len(doc_ids)), np.diff(starts))
        by_term = np.argsort(terms, kind="stable")
        present, first = np.unique(terms[by_term], return_index=True)
        self.lists = {
            term: self._blocked(holder[by_term[low:high]], together[term], sketch)
            for term, low, high in zip(present.tolist(), first, [*first[1:], len(terms)])
        }

    def _entries(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the terms of documents stand, and how many each has."""
        sizes = self.starts[documents + 1] - self.starts[documents]
        return np.repeat(self.starts[documents] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), sizes

    def _blocked(self, documents: np.ndarray, columns: np.ndarray, sketch: np.ndarray) -> Postings:
        """Group a posting list around evenly drawn pivots and summarize each group."""
        pivots = documents[:: -(-len(documents) // -(-len(documents) // BLOCK_DOCUMENTS))]
        block = np.argmax(sketch[documents] @ sketch[pivots].T, axis=1) if len(pivots) > 1 else np.zeros(len(documents), np.int64)
        order = np.argsort(block, kind="stable")
        documents = documents[order]
        _, starts, block = np.unique(block[order], return_index=True, return_inverse=True)
        places, sizes = self._entries(documents)
        asked = self.terms[places]
        column = np.minimum(np.searchsorted(columns, asked), len(columns) - 1)
        used = columns[column] == asked
        highest = np.zeros(len(starts) * len(columns), np.int64)
        np.maximum.at(highest, (np.repeat(block, sizes) * len(columns) + column)[used], self.values[places[used]])
        return Postings(documents, np.append(starts, len(documents)), columns, highest.reshape(len(starts), -1))

    def search(self, query: np.ndarray, hits: int = HITS) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best documents for a query's sorted terms, equal scores by id."""
        lists = [self.lists[term] for term in query.tolist() if term in self.lists]
        found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        if not lists:
            return found, scores
        bounds = np.concatenate([own.highest[:, np.searchsorted(own.columns, query)].sum(axis=1) for own in lists])
        blocks = [own.documents[low:high] for own in lists for low, high in zip(own.starts, own.starts[1:])]
        order = np.argsort(-bounds, kind="stable")
        falling = -bounds[order]
        seen = np.zeros(len(self.doc_ids), bool)
        self.asked[query] = 1
        at, step, least = 0, 1, 1
        # Blocks in the order of their bounds, until no bound reaches the last hit.
        while (reached := min(np.searchsorted(falling, -least, side="right"), at + step)) > at:
            documents = np.unique(np.concatenate([blocks[n] for n in order[at:reached]]))
            documents = documents[~seen[documents]]
            at, step = reached, 2 * step
            if not len(documents):
                continue
            seen[documents] = True
            places, sizes = self._entries(documents)
            worth = np.add.reduceat(self.values[places] * self.asked[self.terms[places]], np.cumsum(sizes) - sizes)
            found, scores = np.append(found, documents[worth > 0]), np.append(scores, worth[worth > 0])
            best = np.lexsort((self.doc_ids[found], -scores))[:hits]
            found, scores = found[best], scores[best]
            if len(found) == hits:
                least = scores[-1]
        self.asked[query] = 0
        return self.doc_ids[found], scores


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """``item_id, text`` rows as ids and different terms, so many at a time."""
    block, size = [], 0
    for item_id, text in queries.select("item_id", "text").toLocalIterator():
        block.append((item_id, sorted(set(terms(text)))))
        size += len(block[-1][1])
        if len(block) == QUERY_BLOCK or size >= QUERY_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search_block(documents: DataFrame, queries: list[tuple[int, list[bytes]]], hits: int) -> DataFrame:
    """``query, item_id, doc_id, score``: the best documents of each segment for each query."""
    vocabulary = {term: n for n, term in enumerate(sorted({term for _, own in queries for term in own}))}
    asked = [np.array([vocabulary[term] for term in own], np.int64) for _, own in queries]
    companions: dict[int, list[np.ndarray]] = {}
    for own in asked:
        for term in own.tolist():
            companions.setdefault(term, []).append(own)
    together = {term: np.unique(np.concatenate(own)) for term, own in companions.items()}
    index = keep(segments(documents, vocabulary), "segments")
    sums = index.agg(F.sum("documents").alias("documents"), F.sum("total").alias("total")).first()
    everything, total = sums["documents"] or 0, sums["total"] or 1
    holders = index.select(F.posexplode("holders").alias("term", "n")).groupBy("term").agg(F.sum("n").alias("n")).collect()
    weights = np.zeros(len(vocabulary), np.int64)
    for row in holders:
        weights[row["term"]] = math.floor(1000 * math.log((2 * everything + 2) / (2 * row["n"] + 1)))
    item_ids = [item_id for item_id, _ in queries]
    shared = documents.sparkSession.sparkContext.broadcast((asked, together, weights, item_ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, together, weights, item_ids = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, lengths, starts, own, counts = (column[row].values.to_numpy() for column in batch.columns)
                if not len(doc_ids):
                    continue
                size = np.repeat(50 + 50 * lengths * everything // total, np.diff(starts))
                counts = counts.astype(np.int64)
                values = weights[own] * (1_000_000_000 * counts // (1000 * counts + 20 * size))
                segment = Segment(doc_ids, starts, own, values, len(weights), together)
                for number, (item_id, query) in enumerate(zip(item_ids, asked)):
                    found, scores = segment.search(query, hits)
                    columns = [np.full(len(found), number), [item_id] * len(found), found, scores]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "item_id", "doc_id", "score"])

    # A segment is little to read but takes seconds to search.
    spread = index.repartition(max(index.count(), 1))
    return spread.select("doc_ids", "lengths", "starts", "terms", "counts").mapInArrow(search, "query long, item_id long, doc_id long, score long")


def ranked_search(documents: DataFrame, queries: DataFrame, hits: int = HITS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``hits`` best ``doc_id, text`` rows for each ``item_id, text`` row.

    Only scores above 0 count; equal scores are ranked by ``doc_id``.  Queries
    that are null, empty or share no term with any document give no rows, and so
    do documents without terms.  Repeated queries each get their results;
    repeated documents are ranked each.  Queries are held on the driver a block
    at a time, and each block is answered in one pass over all documents.
    """
    found = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = [F.desc("score"), F.asc("doc_id")]
    group = F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_GROUPS)).alias("group")
    for block in _query_blocks(queries):
        best = _search_block(documents, block, hits).select("*", group)
        # First in groups, so that no task ranks all hits of a query.
        for keys in (["query", "group"], ["query"]):
            best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= hits)
        found = found.unionByName(best.select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents of ``documents`` that match each ``benchmark`` item best."""
    return ranked_search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))

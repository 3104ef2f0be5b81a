"""Removing passages that occur more than once in a corpus.

A passage is any string of 200 bytes that starts at two places or more.  Sorting
every suffix of a corpus would move each byte many times, so the suffix array is
sparse: every 200 bytes hold at least one anchor, a 50-byte string chosen by its
hash, and equal passages choose equal anchors.  The suffixes that begin with the
same anchor are sorted together with up to 150 bytes on either side.  A scan
with a stack lists the common-prefix intervals of that order: all occurrences
that go on alike to the right.  Within an interval, the occurrences differ to
the left; those that agree far enough are repeats, neighbours in the order or not.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shingles import mix
from .tables import keep, read

PASSAGE = 200
ANCHOR = 50
#: Bytes on each side of an anchor that a passage around it can reach.
REACH = PASSAGE - ANCHOR
#: Bytes of a text that are hashed at a time; the anchors do not depend on it.
BLOCK = 1 << 16
#: Surroundings that one task compares.  Those of an anchor with more are first
#: divided by the bytes that they share.
SORTED_TOGETHER = 50_000
#: Surroundings that a task holds before it hands them on.
ROWS_OUT = 4096
_ODD = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    size = BLOCK + 4 * PASSAGE
    inverse = pow(_ODD, -1, 1 << 64)
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)]) for base in (_ODD, inverse))


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: hash, hash of the surroundings, place.

    In every 200 bytes the 50-byte string with the lowest hash is an anchor, the
    first one if several are equal.  Texts under 200 bytes have none.
    """
    powers, inverses = _powers()
    found = []
    for start in range(0, len(data) - PASSAGE + 1, BLOCK):
        low = max(0, start - REACH)
        block = np.frombuffer(data[low : start + BLOCK + 2 * PASSAGE], np.uint8)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((block + np.uint64(1)) * powers[: len(block)], out=sums[1:])

        def hashed(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
            return mix((sums[end] - sums[begin]) * inverses[begin])

        grams = hashed(np.arange(len(block) - ANCHOR + 1), np.arange(ANCHOR, len(block) + 1))
        first = start - low
        last = min(first + BLOCK, len(block) - PASSAGE + 1)
        # The minimum of each stretch, from minima running forward and backward in blocks of its length.
        width = REACH + 1
        ranked = (grams[first : last + REACH] & np.uint64(0xFFFFFFFF00000000)) | np.arange(last + REACH - first, dtype=np.uint64)
        padded = np.full(-(-len(ranked) // width) * width, 2**64 - 1, np.uint64)
        padded[: len(ranked)] = ranked
        padded = padded.reshape(-1, width)
        forward = np.minimum.accumulate(padded, axis=1).ravel()
        backward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(backward[: last - first], forward[REACH : REACH + last - first])
        at = np.unique(least & np.uint64(0xFFFFFFFF)).astype(np.int64) + first
        begin, end = np.maximum(at - REACH, 0), np.minimum(at + PASSAGE, len(block))
        # Near the edges of the text the surroundings are shorter, which the hash tells apart.
        around = mix(hashed(begin, end) + (at - begin).astype(np.uint64))
        found.append((grams[at], around, at + low))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64)
    joined = [np.concatenate(parts) for parts in zip(*found)]
    _, first = np.unique(joined[2], return_index=True)
    return tuple(part[first] for part in joined)


def _common(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differ.bit_length() + 7) // 8


def prefix_intervals(texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """``(length, first, last)`` of each interval of sorted texts with a longer common
    beginning than any wider interval, found in one scan with a stack."""
    stack = [(0, 0)]
    for n in range(1, len(texts) + 1):
        common = _common(texts[n - 1], texts[n]) if n < len(texts) else -1
        begin = n - 1
        while stack and stack[-1][0] > common:
            length, begin = stack.pop()
            if begin < n - 1:
                yield length, begin, n - 1
        if common >= 0 and (not stack or stack[-1][0] < common):
            stack.append((common, begin))


def extents(lefts: list[bytes], rights: list[bytes]) -> list[tuple[int, int]]:
    """How far each occurrence of an anchor is repeated to the left and to the right.

    ``lefts`` hold the bytes before the anchor, last one first, ``rights`` those
    after it.  ``(-1, -1)`` if no other occurrence shares a passage.
    """
    order = sorted(range(len(rights)), key=rights.__getitem__)
    rank = {item: place for place, item in enumerate(sorted(order, key=lefts.__getitem__))}
    out = [(-1, -1)] * len(rights)
    for right, first, last in prefix_intervals([rights[i] for i in order]):
        members = sorted(order[first : last + 1], key=rank.__getitem__)
        shared = [_common(lefts[a], lefts[b]) for a, b in zip(members, members[1:])]
        for item, before, after in zip(members, [-1, *shared], [*shared, -1]):
            left = max(before, after)
            if left + right >= REACH:
                out[item] = max(out[item][0], left), max(out[item][1], right)
    return out


_OCCURRENCE = "anchor long, around long, doc_id long, at int"
_SURROUNDINGS = "anchor long, around long, left binary, right binary"
_EXTENT = "anchor long, around long, left int, right int"


def _batch(schema: str, columns: list) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    names = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, names)], [n for n, _ in names])


def _occurrences(documents: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[], [], [], []]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found, around, at = anchors((text.as_py() or "").encode())
                for column, part in zip(columns, (found.view(np.int64), around.view(np.int64), np.full(len(at), doc_id), at)):
                    column.append(part)
            yield _batch(_OCCURRENCE, [np.concatenate(c) if c else [] for c in columns])

    return documents.select("doc_id", "text").where("doc_id is not null").mapInArrow(find, _OCCURRENCE)


def _surroundings(documents: DataFrame, needed: DataFrame) -> DataFrame:
    """The bytes around one occurrence of each kind, as ``needed`` lists them by document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column(0), batch.column(1)):
                data = text.as_py().encode()
                for place in places.as_py():
                    at = place["at"]
                    left = data[max(0, at - REACH) : at][::-1]
                    rows.append((place["anchor"], place["around"], left, data[at + ANCHOR : at + PASSAGE]))
                    if len(rows) >= ROWS_OUT:
                        yield _batch(_SURROUNDINGS, list(zip(*rows)))
                        rows = []
            yield _batch(_SURROUNDINGS, list(zip(*rows)) or [[]] * 4)

    places = needed.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "around", "at")).alias("places"))
    texts = documents.select("doc_id", "text").where("text is not null").join(places, "doc_id")
    return texts.select("text", "places").mapInArrow(cut, _SURROUNDINGS)


def _sorted_extents(surroundings: DataFrame, group: str) -> DataFrame:
    """Extents from the interval scan, one group of surroundings after the other."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, rows = None, [], []

        def settle() -> None:
            for (anchor, around, _, _), (left, right) in zip(held, extents([h[2] for h in held], [h[3] for h in held])):
                if left >= 0:
                    rows.append((anchor, around, left, right))

        for batch in batches:
            for found, *rest in zip(*[column.to_pylist() for column in batch.columns]):
                if found != group:
                    settle()
                    group, held = found, []
                held.append(rest)
            yield _batch(_EXTENT, list(zip(*rows)) or [[]] * 4)
            rows = []
        settle()
        yield _batch(_EXTENT, list(zip(*rows)) or [[]] * 4)

    rows = surroundings.select(F.col(group).alias("group"), "anchor", "around", "left", "right")
    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(scan, _EXTENT)


def _halved_extents(surroundings: DataFrame, sorted_together: int) -> DataFrame:
    """The same extents for anchors with more surroundings than one task should hold.

    A passage has ``n`` bytes before its anchor and ``REACH - n`` behind it.  Those
    with ``n`` from ``low`` to ``high`` have ``low`` bytes before and ``REACH - high``
    behind in common, so only surroundings that agree in these are compared.  Where
    several agree in all passages of the range, these are repeats, and one of them
    stands for the others.  The range is halved until the groups that are left are
    small; a range of one leaves none.
    """
    middle = F.expr("int((low + high) / 2)")
    halves = F.array(F.struct("low", middle.alias("high")), F.struct((middle + 1).alias("low"), "high"))
    columns = ["anchor", "around", "left", "right"]
    reach = {"before": F.expr("least(length(left), high)"), "behind": F.expr(f"least(length(right), {REACH} - low)")}
    shared = F.expr(f"xxhash64(anchor, low, substring(left, 1, low), substring(right, 1, {REACH} - high))")
    whole = F.expr("xxhash64(substring(left, 1, before), substring(right, 1, behind))")
    rest, found = surroundings.select(*columns, F.lit(0).alias("low"), F.lit(REACH).alias("high")), []
    for _ in range(REACH.bit_length()):
        # Near the edges of a text a range may have no passage.
        rest = rest.select(*columns, F.inline(halves)).withColumns(reach).where(f"before + behind >= {REACH}")
        rest = keep(rest.withColumns({"shared": shared, "whole": whole}), "surroundings")
        alike = rest.groupBy("shared", "whole").agg(F.count(F.lit(1)).alias("n"), F.min("around").alias("first"))
        alike = keep(alike, "surroundings-alike")
        repeats = rest.join(alike.where("n > 1"), ["shared", "whole"])
        found.append(repeats.select("anchor", "around", F.col("before").alias("left"), F.col("behind").alias("right")))
        sizes = keep(alike.groupBy("shared").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "surroundings-sizes")
        firsts = alike.select("shared", "whole", F.col("first").alias("around"))
        rest = rest.join(firsts, ["shared", "whole", "around"]).join(sizes, "shared")
        found.append(_sorted_extents(rest.where(F.col("kinds") <= sorted_together), "shared"))
        rest = rest.where(F.col("kinds") > sorted_together)
        if not sizes.where(F.col("kinds") > sorted_together).limit(1).count():
            break
    return reduce(DataFrame.unionByName, found)


def repeated_spans(documents: DataFrame, sorted_together: int = SORTED_TOGETHER) -> DataFrame:
    """``doc_id, spans`` of the documents that hold repeated passages.

    ``spans`` are ``struct<begin, end>`` in bytes of the UTF-8 text; they overlap
    where passages do.  ``doc_id`` tells documents apart: rows that repeat one
    are the same document.  Null ids are ignored.
    """
    found = keep(_occurrences(documents), "anchors")
    place = F.xxhash64("doc_id", "at")
    repeated = found.groupBy("anchor").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low != high")
    # Kept first, so that the join can split an anchor that very many texts hold.
    repeated = keep(repeated.select("anchor"), "repeated-anchors")
    found = keep(found.join(repeated, "anchor"), "anchors")
    place = F.struct("doc_id", "at")
    kinds = found.groupBy("anchor", "around").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    kinds = keep(kinds.select("anchor", "around", "first.*", (F.col("first") != F.col("last")).alias("again")), "anchor-kinds")
    # Where all surroundings of an anchor occur again, no bytes need comparing.
    open_ = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("again").alias("settled")).where("not settled")
    around = keep(_surroundings(documents, kinds.join(open_.select("anchor"), "anchor")), "surroundings")
    many = open_.where(F.col("kinds") > sorted_together).select("anchor")
    partial = _sorted_extents(around.join(many, "anchor", "left_anti"), "anchor")
    if many.limit(1).count():
        partial = partial.unionByName(_halved_extents(around.join(many, "anchor"), sorted_together))
    whole = kinds.where("again").select("anchor", "around", F.lit(REACH).alias("left"), F.lit(REACH).alias("right"))
    reach = whole.unionByName(partial).groupBy("anchor", "around").agg(F.max("left").alias("left"), F.max("right").alias("right"))
    # Kept first as well: the join can then split the places of a common anchor.
    reach = keep(reach, "anchor-extents")
    span = F.struct(
        F.greatest(F.col("at") - F.col("left"), F.lit(0)).alias("begin"), (F.col("at") + F.lit(ANCHOR) + F.col("right")).alias("end")
    )
    return found.join(reach, ["anchor", "around"]).groupBy("doc_id").agg(F.collect_set(span).alias("spans"))


def merged(spans: Iterable[dict] | None, size: int) -> list[tuple[int, int]]:
    """Spans in order, those that overlap or touch as one, none past the end."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], min(s["end"], size)) for s in (() if spans is None else spans)):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((begin, end))
    return out


def without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The bytes outside the spans."""
    ends = [0, *(end for _, end in spans)]
    begins = [*(begin for begin, _ in spans), len(data)]
    return b"".join(data[a:b] for a, b in zip(ends, begins))


def remove_repeats(documents: DataFrame, text: str = "text") -> DataFrame:
    """Documents with repeated passages cut out of their texts.

    Characters that a cut leaves incomplete go too.  ``n_chars`` follows the new
    text where the table has it.  Null texts stay null.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        rows = []
        for value, found in zip(texts, spans):
            if value is None or found is None:
                rows.append(value)
                continue
            data = value.encode()
            rows.append(without(data, merged(found, len(data))).decode("utf-8", "ignore"))
        return pd.Series(rows, dtype=object)

    joined = documents.join(repeated_spans(documents.select("doc_id", F.col(text).alias("text"))), "doc_id", "left")
    # Texts without repeats are not sent to Python.
    repeats = F.when(F.col("spans").isNotNull(), F.col(text))
    joined = joined.withColumn(text, F.when(F.col("spans").isNull(), F.col(text)).otherwise(cut(repeats, "spans")))
    if "n_chars" in documents.columns:
        joined = joined.withColumn("n_chars", F.length(text).cast("long"))
    return joined.select(*documents.columns)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once repeated passages are removed.

    ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``; null texts are empty.
    """
    documents = read(spark, folder, "documents").select("doc_id", "text")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*batch.columns):
                data = (text.as_py() or "").encode()
                spans = merged(found.as_py(), len(data))
                rest = without(data, spans)
                rows.append((doc_id.as_py(), len(data), len(data) - len(rest), len(spans), hashlib.sha256(rest).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 5
            arrays = [pa.array(c, pa.string() if n == 4 else pa.int64()) for n, c in enumerate(columns)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return documents.join(repeated_spans(documents), "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(measure, schema)

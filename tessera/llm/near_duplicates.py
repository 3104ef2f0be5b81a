"""Near-duplicate groups by MinHash sketches, banding and exact confirmation.

Documents with the same shingle set form a class, and only one document of each
class goes on.  Bands of sketch coordinates deal the classes to buckets.  In a
bucket every class is compared with one pivot, the one with the fewest shingles
of its own; only classes that stay apart after that are compared with each
other.  So a large group of copies costs as many comparisons as it has members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .shingles import DIGEST_WORDS, band_keys, parity_digest, shingle_set, sketch
from .tables import keep, read

#: Coordinates in each band.
BAND_SIZE = 4
#: Most probable miss of a pair right at the threshold.  For 85 % this takes 16
#: bands, which miss it with a probability of (1 - 0.85**4)**16, 7 in a million.
MISSED = 1e-5
PERCENT = 85
#: Up to this many document ids are sent to every executor; more are joined by shuffle.
BROADCAST_IDS = 2_000_000


def bands_for(percent: int) -> int:
    """How many bands find pairs of this similarity; lower ones take more."""
    apart = 1 - (percent / 100) ** BAND_SIZE
    return max(16, math.ceil(math.log(MISSED) / math.log(apart))) if apart > 0 else 16


def sketches(documents: DataFrame, count: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands`` for each ``doc_id, text`` row, with ``count`` bands.

    ``set_key`` is a 128-bit digest of the shingle set, null if it is empty.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, bands = [], [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py())
                counts.append(len(found))
                # Two sums of differently scrambled hashes make the digest of a set.
                with np.errstate(over="ignore"):
                    odd = found * (found >> np.uint64(7) | np.uint64(1))
                keys.append(b"".join(int(x.sum()).to_bytes(8, "little") for x in (odd, odd ^ found)) if len(found) else None)
                bands.append(band_keys(sketch(found, BAND_SIZE * count), count).view(np.int64) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return documents.select("doc_id", "text").mapInArrow(compute, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def shingle_sets(documents: DataFrame) -> DataFrame:
    """``doc_id, shingles, digest``: the sorted distinct shingle hashes of each text and their parity digest."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Row by row in small batches, since sets are larger than texts.
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingle_set(text.as_py())
                lists = [pa.array([x.view(np.int64)], pa.list_(pa.int64())) for x in (found, parity_digest(found))]
                yield pa.RecordBatch.from_arrays([pa.array([doc_id], pa.int64()), *lists], ["doc_id", "shingles", "digest"])

    return documents.select("doc_id", "text").mapInArrow(compute, "doc_id long, shingles array<long>, digest array<long>")


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar enough, given their sizes and how many of
    their shingles stand in any other set at all."""
    most = F.least(f"{a}.shared", f"{b}.shared")
    return 100 * most >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size") - most)


def _close(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar enough, given their digests.

    The sets differ in at least as many shingles as their digests do in bits.
    """
    size = F.col(f"{a}.size") + F.col(f"{b}.size")
    bits = (F.bit_count(F.get(f"{a}.digest", F.lit(i)).bitwiseXOR(F.get(f"{b}.digest", F.lit(i)))) for i in range(DIGEST_WORDS))
    return (100 + percent) * (size - sum(bits, F.lit(0))) >= 2 * percent * size


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``a, b`` pairs whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", both.alias("both"), (F.size("sa") + F.size("sb")).alias("sum"))
    return joined.where(100 * F.col("both") >= percent * (F.col("sum") - F.col("both"))).select("a", "b")


def _few(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each ``doc_id, text`` row.

    Two documents are linked if their five-word shingle sets agree to at least
    ``percent``.  A component is named after its smallest document, which alone
    is kept.  Texts without words, null ones included, are linked with nothing.
    Repeated rows of a document are one node and each get the same answer.
    """
    count = bands_for(percent)
    rows = keep(sketches(documents, count), "sketches")
    filled = rows.where("set_key is not null")
    # The first row of each class stands for it; equal sets have equal bands.
    classes = keep(filled.groupBy("set_key").agg(F.min("doc_id").alias("class_id"), F.first("bands").alias("bands")), "classes")
    banded = classes.select(F.col("class_id").alias("doc_id"), F.posexplode("bands").alias("band", "key"))
    shared_keys = banded.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band", "key")
    members = keep(banded.join(shared_keys, ["band", "key"]), "buckets")

    candidates = members.select("doc_id").distinct()
    sets = keep(shingle_sets(documents.select("doc_id", "text").join(_few(candidates), "doc_id", "left_semi")).dropDuplicates(["doc_id"]), "shingles")
    alone = (
        sets.select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id"))
        .where("n = 1")
        .groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("alone"))
    )
    sizes = sets.select("doc_id", F.size("shingles").alias("size")).join(alone, "doc_id", "left")
    sizes = sizes.select("doc_id", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("shared"))
    live = keep(members.join(sizes.where(100 * F.col("shared") >= percent * F.col("size")), "doc_id"), "buckets")

    # The pivot has the smallest share of shingles that nothing else has.
    own = (F.col("size") - F.col("shared")) / F.col("size")
    pivots = live.groupBy("band", "key").agg(F.min(F.struct(own.alias("own"), "doc_id", "size", "shared")).alias("pivot"))
    pivots = pivots.select("band", "key", F.col("pivot.doc_id").alias("doc_id"), F.col("pivot.size").alias("size"), F.col("pivot.shared").alias("shared"))
    same = (F.col("x.band") == F.col("y.band")) & (F.col("x.key") == F.col("y.key"))
    spokes = live.alias("x").join(pivots.alias("y"), same & (F.col("x.doc_id") != F.col("y.doc_id")) & _possible("x", "y", percent))
    spokes = spokes.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()
    links = keep(_confirmed(spokes, sets, percent), "links")

    # What is still apart: each pair once, in the first band that it shares.
    found = connected_components(links).withColumnRenamed("node", "doc_id")
    apart = live.join(found, "doc_id", "left").withColumn("part", F.coalesce("component", "doc_id"))
    mixed = apart.groupBy("band", "key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("band", "key")
    bands = classes.select(F.col("class_id").alias("doc_id"), "bands")
    apart = apart.join(mixed, ["band", "key"]).join(bands, "doc_id").join(sets.select("doc_id", "digest"), "doc_id")
    apart = keep(apart, "apart")
    band = F.filter(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: F.get("x.bands", i) == F.get("y.bands", i))[0]
    across = apart.alias("x").join(
        apart.alias("y"),
        same
        & (F.col("x.doc_id") < F.col("y.doc_id"))
        & (F.col("x.part") != F.col("y.part"))
        & _possible("x", "y", percent)
        & _close("x", "y", percent)
        & (band == F.col("x.band")),
    )
    across = _confirmed(across.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")), sets, percent)
    groups = connected_components(links.unionByName(keep(across, "links")))

    named = classes.select("set_key", "class_id").join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
    named = named.select("set_key", F.coalesce("component", "class_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return rows.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``, for sets that agree to at least 85 %."""
    return near_duplicates(read(spark, folder, "documents"))

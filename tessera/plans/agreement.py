"""How far word encoders agree on the same tokens (linear centred kernel alignment)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import annotations as A
from .vectors import WORD_COLUMNS, word_vecs

WIDTHS = {"enc_a": 48, "enc_b": 32, "enc_c": 16}


def product_sums(tokens: DataFrame, widths: dict[str, int]) -> np.ndarray:
    """Sum over all tokens of the products of every two numbers in ``[1, *vectors]``.

    Tokens with a missing, infinite or undefined number are left out.  Each task
    adds up its own products; what is left has a fixed size, whatever the input.
    """
    size = 1 + sum(widths.values())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            parts = [np.ones((batch.num_rows, 1))]
            for column, width in zip(batch.columns, widths.values()):
                numbers = column.flatten().to_numpy(zero_copy_only=False)
                parts.append(numbers.astype(np.float64).reshape(-1, width))
            rows = np.hstack(parts)
            rows = rows[np.isfinite(rows).all(axis=1)]
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "total"])

    sums = tokens.select(*widths).mapInArrow(add_up, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    out = np.zeros(size * size)
    for cell, total in sums.collect():
        out[cell] = total
    return out.reshape(size, size)


def agreement(tokens: DataFrame, widths: dict[str, int]) -> DataFrame:
    """``model_1, model_2, tokens, agreement`` for each pair of vector columns."""
    sums = product_sums(tokens, widths)
    count = sums[0, 0]
    centred = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / max(count, 1)
    ends = np.cumsum([0, *widths.values()])
    place = {name: slice(ends[i], ends[i + 1]) for i, name in enumerate(widths)}
    rows = []
    for x, y in combinations(widths, 2):
        divisor = np.linalg.norm(centred[place[x], place[x]]) * np.linalg.norm(centred[place[y], place[y]])
        value = np.linalg.norm(centred[place[x], place[y]]) ** 2 / divisor if divisor > 0 else None
        rows.append((x, y, int(count), None if value is None else float(min(value, 1.0))))
    return tokens.sparkSession.createDataFrame(rows, "model_1 string, model_2 string, tokens long, agreement double")


def encoder_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of each pair of word encoders over all tokens that all three cover."""
    typed = word_vecs(spark, root).select(*[A.of_type(F.col(c), A.WORD_EMBEDDINGS)["embeddings"].alias(c) for c in WORD_COLUMNS])
    first, *others = WORD_COLUMNS
    aligned = typed
    for other in others:
        aligned = aligned.where(F.size(first) == F.size(other))
    tokens = aligned.select(F.explode(F.arrays_zip(*WORD_COLUMNS)).alias("t")).select("t.*")
    for name, width in WIDTHS.items():
        tokens = tokens.where(F.size(name) == width)
    return agreement(tokens, WIDTHS)

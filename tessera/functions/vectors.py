"""Element-wise combination of the vectors of several models.

k annotation columns of n annotations each give one column of n: position i
combines the i-th annotation of every column.  Alignment is by position only;
texts are never compared.  Position i has the width of its longest vector, and
each dimension uses only the vectors that have it (no zero padding).

* ``average``: float32 sum in column order starting at 0, divided by the
  number of contributors and kept as float32.  NaN propagates.
* ``max``: greatest value; NaN counts as greater than any number.
* ``min``: least value; NaN only when every value is NaN.

A row whose columns hold different numbers of annotations of the expected
type is misaligned and combines to null; a row with none combines to an empty
array.  All of it is a projection: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import annotations as A
from .punctuation import TRIM_CHARS

AVERAGE, MAX, MIN = "average", "max", "min"
MODES = (AVERAGE, MAX, MIN)



def _zero() -> Column:
    return F.lit(0.0).cast("float")


def _empty() -> Column:
    return F.array().cast(T.ArrayType(T.FloatType()))

COMBINED = T.StructType(
    [
        T.StructField("begin", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("result", T.StringType()),
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]
)


def normalize_mode(mode: str | None) -> str:
    """Trim and lower-case a mode name; ``None`` means average."""
    if mode is None:
        return AVERAGE
    if not isinstance(mode, str):
        raise ValueError(f"aggregator must be a string, got {type(mode).__name__}")
    m = mode.strip(TRIM_CHARS).lower()
    if m not in MODES:
        raise ValueError(f"aggregator must be one of {', '.join(MODES)}; got {mode!r}")
    return m


def _fold(vs: list[Column], step) -> Column:
    """Fold k arrays element by element with ``zip_with``; the shorter array
    of a pair is padded with nulls, so the result has the longest width."""
    acc = vs[0]
    for v in vs[1:]:
        acc = F.zip_with(acc, v, step)
    return acc


def _present(vs: list[Column], d: Column) -> Column:
    """How many of the vectors have a non-null value at dimension ``d``."""
    return sum((F.get(v, d).isNotNull().cast("int") for v in vs[1:]), F.get(vs[0], d).isNotNull().cast("int"))


def combine_vectors(vectors: Sequence[Column], mode: str = AVERAGE) -> Column:
    """Combine k float vectors of one position element by element.

    The sum is one ``zip_with`` pass per extra input (float32 additions in
    column order, starting at 0); the mean divides by the number of inputs
    present at each dimension and casts back to float32.
    """
    mode = normalize_mode(mode)
    vs = [F.coalesce(v, _empty()) for v in vectors]
    if mode == AVERAGE:
        zero = _zero()
        start = F.transform(vs[0], lambda x: zero + F.coalesce(x, zero))
        total = _fold([start, *vs[1:]], lambda s, x: F.coalesce(s, zero) + F.coalesce(x, zero))
        return F.transform(
            total,
            lambda s, d: F.when(_present(vs, d) > 0, (s / _present(vs, d)).cast("float")),
        )
    if len(vs) == 1:
        return vs[0]
    pick = F.greatest if mode == MAX else F.least
    return _fold(vs, lambda a, b: pick(a, b))


def with_combined(
    df: DataFrame,
    input_cols: Sequence[str],
    expected_type: str,
    mode: str,
    output_col: str,
) -> DataFrame:
    """Append ``output_col``: ``array<struct<begin, end, result, metadata,
    vector>>`` combining ``input_cols`` in order, null when misaligned.

    Span, text and metadata come from the first column.  The typed arrays are
    materialised in their own projection so each filter runs once per row.
    """
    if not input_cols:
        raise ValueError("at least one input column is required")
    mode = normalize_mode(mode)
    keys = [f"__typed_{i}" for i in range(len(input_cols))]
    staged = df.select(
        "*", *[A.of_type(F.col(c), expected_type).alias(k) for c, k in zip(input_cols, keys)]
    )
    sizes = [F.size(F.col(k)) for k in keys]
    aligned = F.lit(True)
    for s in sizes[1:]:
        aligned = aligned & (s == sizes[0])
    zipped = F.arrays_zip(*[F.col(k) for k in keys])

    def position(z: Column) -> Column:
        first = z[keys[0]]
        return F.struct(
            first["begin"].alias("begin"),
            first["end"].alias("end"),
            first["result"].alias("result"),
            first["metadata"].alias("metadata"),
            combine_vectors([z[k]["embeddings"] for k in keys], mode).alias("vector"),
        )

    combined = F.when(aligned, F.transform(zipped, position))
    return staged.withColumn(output_col, combined).drop(*keys)


def typed_count(col: Column, expected_type: str) -> Column:
    """Annotations of the expected type; null when the column is null."""
    return F.when(col.isNotNull(), F.size(A.of_type(col, expected_type)))


def combine_matrices(mats: Sequence, mode: str = AVERAGE):
    """The rule of ``combine_vectors`` for k dense batches (numpy arrays of
    shape (n, width_k), float32), each model with one width.

    Used where vectors are produced in Python anyway (encoder ensembles), so
    they are combined before leaving the batch.  Dimension d averages the
    models wider than d: a float32 sum in model order starting at 0, divided
    in double and rounded to float32, exactly as the native expression does.
    """
    import numpy as np

    mode = normalize_mode(mode)
    n = mats[0].shape[0]
    width = max(m.shape[1] for m in mats)
    if mode == AVERAGE:
        total = np.zeros((n, width), dtype=np.float32)
        counts = np.zeros(width, dtype=np.float64)
        for m in mats:
            w = m.shape[1]
            total[:, :w] += m.astype(np.float32, copy=False)
            counts[:w] += 1
        return (total.astype(np.float64) / counts).astype(np.float32)
    # Spark orders NaN above every number: a maximum with NaN is NaN
    # (np.maximum), a minimum is NaN only when all values are (np.fmin).
    pick = np.maximum if mode == MAX else np.fmin
    out = np.zeros((n, width), dtype=np.float32)
    seen = np.zeros(width, dtype=bool)
    for m in mats:
        w = m.shape[1]
        out[:, :w] = np.where(seen[:w], pick(out[:, :w], m), m)
        seen[:w] = True
    return out

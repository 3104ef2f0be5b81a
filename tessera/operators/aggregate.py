"""Stages that combine the vectors of several models element by element."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import annotations as A
from ..functions import vectors as V
from .base import AnnotationStage


class Aggregator:
    """Names of the combination modes."""

    AVERAGE = V.AVERAGE
    MAX = V.MAX
    MIN = V.MIN


class _EmbeddingsAggregator(AnnotationStage):
    """Combines k embedding columns into one, position by position.

    ``aggregator`` is ``average`` (default), ``max`` or ``min``, normalised
    (trimmed, lower-cased) and checked when set.  Rows whose columns hold
    different numbers of annotations raise an error at run time when
    ``failOnMisaligned`` is true (default); otherwise they give null.
    """

    expected_type = ""
    drop_metadata_keys: tuple[str, ...] = ()

    aggregator = Param(Params._dummy(), "aggregator", "average, max or min", TypeConverters.toString)
    failOnMisaligned = Param(
        Params._dummy(), "failOnMisaligned", "raise on rows of unequal counts", TypeConverters.toBoolean
    )

    def _init_defaults(self, kwargs):
        self._setDefault(aggregator=V.AVERAGE, failOnMisaligned=True)
        self._apply_kwargs(kwargs)

    def setAggregator(self, value):
        return self._set(aggregator=V.normalize_mode(value))

    def getAggregator(self) -> str:
        return self.getOrDefault(self.aggregator)

    def setFailOnMisaligned(self, value: bool):
        return self._set(failOnMisaligned=bool(value))

    def _annotate(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        out = self.getOutputCol()
        combined = V.with_combined(dataset, cols, self.expected_type, self.getAggregator(), out)
        counts = F.concat_ws(
            ", ",
            *[F.concat(F.lit(f"{c}="), F.size(A.of_type(F.col(c), self.expected_type)).cast("string")) for c in cols],
        )
        value = F.col(out)
        if self.getOrDefault(self.failOnMisaligned):
            value = F.when(
                value.isNull(),
                F.raise_error(F.concat(F.lit("annotation counts differ: "), counts)),
            ).otherwise(value)
        drop = list(self.drop_metadata_keys)

        def to_annotation(p):
            meta = p["metadata"]
            if drop:
                meta = F.map_filter(meta, lambda k, v: ~k.isin(drop))
            return A.annotation(self.expected_type, p["begin"], p["end"], p["result"], meta, p["vector"])

        return combined.withColumn(out, F.transform(value, to_annotation))


class WordEmbeddingsAggregator(_EmbeddingsAggregator):
    """Combines word-embedding columns; metadata of the first column, minus ``pieceId``."""

    expected_type = produces = A.WORD_EMBEDDINGS
    accepts = (A.WORD_EMBEDDINGS,)
    drop_metadata_keys = ("pieceId",)

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None, aggregator=None, failOnMisaligned=None):
        super().__init__()
        self._init_defaults(self._input_kwargs)


class SentenceEmbeddingsAggregator(_EmbeddingsAggregator):
    """Combines sentence-embedding columns; all metadata of the first column is kept."""

    expected_type = produces = A.SENTENCE_EMBEDDINGS
    accepts = (A.SENTENCE_EMBEDDINGS,)

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None, aggregator=None, failOnMisaligned=None):
        super().__init__()
        self._init_defaults(self._input_kwargs)

"""``CamelCaseTokenizer``: split tokens at case and digit boundaries."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import annotations as A
from ..functions import camel
from .base import AnnotationStage


class CamelCaseTokenizer(AnnotationStage):
    """Replaces each token annotation by its camel-case pieces.

    Pieces keep spans in the whole text; their metadata is ``{"token": n}``
    with n the parent's ordinal among the row's token annotations.  With
    ``disableNumbers`` only capitals start a split.
    """

    accepts = (A.TOKEN,)
    produces = A.TOKEN

    disableNumbers = Param(
        Params._dummy(), "disableNumbers", "split only before capitals", TypeConverters.toBoolean
    )

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None, disableNumbers=None):
        super().__init__()
        self._setDefault(inputCols=[A.TOKEN], outputCol="camelCase", disableNumbers=False)
        self._apply_kwargs(self._input_kwargs)

    def setDisableNumbers(self, value):
        if not isinstance(value, bool):
            raise ValueError("disableNumbers must be a boolean")
        return self._set(disableNumbers=value)

    def getDisableNumbers(self) -> bool:
        return self.getOrDefault(self.disableNumbers)

    def _annotate(self, dataset: DataFrame) -> DataFrame:
        pieces = camel.split_tokens(F.col(self.getInputCols()[0]), self.getDisableNumbers())
        return dataset.withColumn(self.getOutputCol(), camel.pieces_to_annotations(pieces))

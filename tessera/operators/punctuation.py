"""``PunctuationCleaner``: drop tokens that are exactly one punctuation mark."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import annotations as A
from ..functions import punctuation as P
from .base import AnnotationStage


class PunctuationCleaner(AnnotationStage):
    """Removes token annotations whose trimmed text equals one of the marks.

    ``punctuations`` defaults to the 32 ASCII marks; ``exceptions`` (default
    none) are spared.  Each mark is one character or a backslash pair; bad
    values are rejected when set.  ``addExceptions`` prepends to the current
    exceptions and keeps duplicates.
    """

    accepts = (A.TOKEN,)
    produces = A.TOKEN

    punctuations = Param(Params._dummy(), "punctuations", "marks to drop", TypeConverters.toListString)
    exceptions = Param(Params._dummy(), "exceptions", "marks never dropped", TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None, punctuations=None, exceptions=None):
        super().__init__()
        self._setDefault(
            inputCols=[A.TOKEN],
            outputCol="cleanedPunctuations",
            punctuations=list(P.DEFAULT_MARKS),
            exceptions=[],
        )
        self._apply_kwargs(self._input_kwargs)

    def setPunctuations(self, values):
        return self._set(punctuations=P.validate_marks(values, "punctuations"))

    def getPunctuations(self):
        return self.getOrDefault(self.punctuations)

    def setExceptions(self, values):
        return self._set(exceptions=P.validate_marks(values, "exceptions"))

    def addExceptions(self, values):
        values = P.validate_marks(values, "exceptions")
        return self._set(exceptions=values + list(self.getExceptions()))

    def getExceptions(self):
        return self.getOrDefault(self.exceptions)

    def effectiveMarks(self) -> list[str]:
        """Marks that will be dropped: punctuations minus exceptions."""
        return P.effective_marks(self.getPunctuations(), self.getExceptions())

    def _annotate(self, dataset: DataFrame) -> DataFrame:
        source = F.col(self.getInputCols()[0])
        kept = P.clean(source, self.effectiveMarks())
        with_vectors = F.transform(
            kept,
            lambda a: A.annotation(a["annotatorType"], a["begin"], a["end"], a["result"], a["metadata"]),
        )
        return dataset.withColumn(self.getOutputCol(), with_vectors)

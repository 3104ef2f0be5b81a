"""Common base for annotation stages.

A stage is a ``pyspark.ml`` ``Transformer`` that appends one annotation column.
It learns nothing, so it is its own model; ``Pipeline.fit`` just returns a
``PipelineModel`` holding it.  Parameters persist with ``DefaultParamsWritable``
and the class reloads with ``DefaultParamsReadable``, so saved pipelines load
on any cluster with this package installed.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from ..functions.annotations import annotation_type, declared


class AnnotationStage(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Transformer with input columns, one output column and persistence.

    Output columns carry their annotation type in the schema.  A stage refuses
    an input column of another type, or of no annotations at all, while the
    query is planned, before any data is read.  Columns of tables from elsewhere
    carry no type until ``annotations.declared`` gives them one; they are taken
    as they are.
    """

    #: Annotation types that input columns may have; the stages that read plain text have none.
    accepts: tuple[str, ...] = ()
    #: Annotation type of the output column, if it holds annotations.
    produces: str | None = None

    def _annotate(self, dataset: DataFrame) -> DataFrame:
        """The dataset with the output column."""
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for name in self.getInputCols() if self.accepts else ():
            found = annotation_type(dataset.schema, name)
            if found is not None and found not in self.accepts:
                raise ValueError(f"{type(self).__name__} takes {' or '.join(self.accepts)} annotations, but column {name} holds {found}")
        annotated = self._annotate(dataset)
        return declared(annotated, self.getOutputCol(), self.produces) if self.produces else annotated

    def setInputCols(self, value):
        if isinstance(value, str):
            value = [value]
        value = list(value)
        if not value:
            raise ValueError("inputCols must name at least one column")
        return self._set(inputCols=value)

    def setOutputCol(self, value: str):
        if not isinstance(value, str) or not value:
            raise ValueError("outputCol must be a non-empty string")
        return self._set(outputCol=value)

    def _apply_kwargs(self, kwargs: dict) -> None:
        """Route constructor keywords through the validating setters."""
        for name, value in kwargs.items():
            if value is None:
                continue
            setter = getattr(self, "set" + name[0].upper() + name[1:])
            setter(value)


__all__ = ["AnnotationStage", "keyword_only"]

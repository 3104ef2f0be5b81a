"""Stages that attach vectors from a caller-supplied encoder."""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import annotations as A
from ..functions import encoders as E
from .base import AnnotationStage


class _EncoderStage(AnnotationStage):
    encoder = Param(Params._dummy(), "encoder", "import path of the encoder class", TypeConverters.toString)
    encoderOptions = Param(Params._dummy(), "encoderOptions", "JSON options of the encoder", TypeConverters.toString)

    def setEncoder(self, value: str):
        if not isinstance(value, str) or "." not in value:
            raise ValueError("encoder must be an import path such as package.module.Class")
        return self._set(encoder=value)

    def setEncoderOptions(self, value):
        if isinstance(value, dict):
            value = json.dumps(value, sort_keys=True)
        json.loads(value)
        return self._set(encoderOptions=value)

    def _options(self) -> dict:
        return json.loads(self.getOrDefault(self.encoderOptions))


class WordEmbeddings(_EncoderStage):
    """Gives every token annotation a vector; the encoder sees each row's
    whole token sequence.  Output annotations keep the token's span and
    carry metadata ``sentence`` and ``token`` (the embedded text)."""

    accepts = (A.TOKEN,)
    produces = A.WORD_EMBEDDINGS

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None, encoder=None, encoderOptions=None):
        super().__init__()
        self._setDefault(
            inputCols=[A.TOKEN], outputCol="embeddings", encoder=E.HASHING_ENCODER, encoderOptions="{}"
        )
        self._apply_kwargs(self._input_kwargs)

    def _annotate(self, dataset: DataFrame) -> DataFrame:
        toks = A.of_type(F.col(self.getInputCols()[0]), A.TOKEN)
        staged = dataset.withColumn("__toks", toks)
        enc = E.encode_sequences(F.col("__toks")["result"], self.getOrDefault(self.encoder), self._options())
        staged = staged.withColumn("__enc", enc)
        out = F.zip_with(
            F.col("__toks"),
            F.col("__enc"),
            lambda t, e: A.annotation(
                A.WORD_EMBEDDINGS,
                t["begin"],
                t["end"],
                e["result"],
                F.map_concat(
                    F.create_map(F.lit("token"), t["result"]),
                    F.create_map(F.lit("sentence"), F.coalesce(A.metadata_value(t, "sentence"), F.lit("0"))),
                ),
                e["vector"],
            ),
        )
        return staged.withColumn(self.getOutputCol(), out).drop("__toks", "__enc")


class SentenceEmbeddings(_EncoderStage):
    """Gives every sentence annotation a vector.  With ``caseSensitive``
    false the encoder sees lower-cased text, so sentences differing only in
    case get equal vectors."""

    accepts = (A.SENTENCE,)
    produces = A.SENTENCE_EMBEDDINGS

    caseSensitive = Param(Params._dummy(), "caseSensitive", "encode text as written", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None, encoder=None, encoderOptions=None, caseSensitive=None):
        super().__init__()
        self._setDefault(
            inputCols=[A.SENTENCE],
            outputCol="sentence_embeddings",
            encoder=E.HASHING_ENCODER,
            encoderOptions="{}",
            caseSensitive=False,
        )
        self._apply_kwargs(self._input_kwargs)

    def setCaseSensitive(self, value: bool):
        return self._set(caseSensitive=bool(value))

    def _annotate(self, dataset: DataFrame) -> DataFrame:
        sents = A.of_type(F.col(self.getInputCols()[0]), A.SENTENCE)
        staged = dataset.withColumn("__sents", sents)
        texts = F.col("__sents")["result"]
        if not self.getOrDefault(self.caseSensitive):
            texts = F.transform(texts, lambda t: F.lower(t))
        enc = E.encode_sequences(texts, self.getOrDefault(self.encoder), self._options())
        staged = staged.withColumn("__enc", enc)
        out = F.zip_with(
            F.col("__sents"),
            F.col("__enc"),
            lambda s, e: A.annotation(
                A.SENTENCE_EMBEDDINGS,
                s["begin"],
                s["end"],
                s["result"],
                F.map_concat(
                    F.create_map(F.lit("token"), s["result"]),
                    F.create_map(F.lit("sentence"), F.coalesce(A.metadata_value(s, "sentence"), F.lit("0"))),
                    F.create_map(F.lit("pieceId"), F.lit("-1")),
                ),
                e["vector"],
            ),
        )
        return staged.withColumn(self.getOutputCol(), out).drop("__sents", "__enc")

"""Exact token counts for a SentencePiece BPE model.

No entry of such a vocabulary has a space behind another character, so no merge
ever joins a word to the space after it.  A text can be cut in front of its
spaces and the parts counted alone.  Most parts are entries of the vocabulary
that encode to themselves; which ones do is found out once, from the model
alone, and those parts count as one token without any merging.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read

SPACE = "▁"  # how the model writes a space
TOKEN_LIMIT = 4096
REMEMBERED_PARTS = 300_000
LONGEST_REMEMBERED = 64
_PART = re.compile(r" *[^ ]+| +")
_BLOCK = 1 << 20


class PartCounts(dict):
    """Token count of each part of a text; parts begin with their spaces.

    Starts with the vocabulary strings that encode alone as one token.  Other
    parts are merged by the model on first sight; a bounded number of short
    ones is remembered.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self.model.get_piece_size())
        special = (self.model.is_control, self.model.is_unknown, self.model.is_byte, self.model.is_unused)
        pieces = [self.model.id_to_piece(i) for i in ids if not any(kind(i) for kind in special)]
        #: Whether texts may be cut in front of spaces.
        self.separable = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        words = [piece.replace(SPACE, " ") for piece in pieces if piece.startswith(SPACE)]
        encoded = self.model.encode([word[1:] for word in words], num_threads=1)
        self.whole = {word: 1 for word, tokens in zip(words, encoded) if len(tokens) == 1}
        super().__init__(self.whole)

    def __missing__(self, part: str) -> int:
        # The model itself puts one space in front of what it encodes, unless that is nothing.
        count = len(self.model.encode(part[1:])) if len(part) > 1 else 1
        if len(part) <= LONGEST_REMEMBERED:
            if len(self) >= len(self.whole) + REMEMBERED_PARTS:
                self.clear()
                self.update(self.whole)
            self[part] = count
        return count

    def of(self, text: str | None) -> int:
        """Number of tokens of a whole text; none for null and empty texts."""
        if not text:
            return 0
        if not self.separable:
            return len(self.model.encode(text))
        text = " " + text.replace(SPACE, " ")
        if len(text) <= _BLOCK:
            return sum(map(self.__getitem__, _PART.findall(text)))
        return sum(self[part[0]] for part in _PART.finditer(text))


@lru_cache(maxsize=2)
def part_counts(model_file: str) -> PartCounts:
    """The counts of one model, made once in each Python worker."""
    return PartCounts(model_file)


def token_count(text: Column, model_file: str) -> Column:
    """Number of tokens of a text column, without begin, end or added tokens."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = part_counts(model_file)
        for texts in batches:
            yield pd.Series([counts.of(text) for text in texts], dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it passes the token limit.

    One row per row of ``documents``: ``doc_id, n_bytes, n_tokens, over_limit``.
    Null and empty texts have 0 bytes and 0 tokens.  Repeated rows each get
    their row; other columns of the table are ignored.
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (
        read(spark, folder, "documents")
        .select(
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            token_count(F.col("text"), model).alias("n_tokens"),
        )
        .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
    )

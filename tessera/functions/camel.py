"""Camel-case and digit splitting of token annotations, as native expressions.

Boundaries are zero-width, so a token's pieces always concatenate back to it.
Letters and digits are ASCII only.  Default mode splits

* between a lower-case letter and a capital,
* between a capital or digit and a capital followed by a lower-case letter,
* between a letter and a digit.

With numbers disabled, a token is split before every capital that is neither
first nor preceded by a capital, and between a capital and a capital followed
by a lower-case letter; digits never start a split.

Annotations and spans are split in Arrow batches; a piece's offset is the running
length of the pieces before it.  ``split_text`` is the native form for single texts.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import annotations as A

# Zero-width boundaries of the default mode (a regex of Java and Python).
DEFAULT_BOUNDARY = r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z0-9])(?=[A-Z][a-z])|(?<=[A-Za-z])(?=[0-9])"
# Zero-width boundaries when digit boundaries are ignored (a regex of Java and Python).
NO_NUMBERS_BOUNDARY = r"(?<=[^A-Z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"

PIECE = T.StructType(
    [
        T.StructField("piece", T.StringType()),
        T.StructField("begin", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("parent", T.IntegerType()),
    ]
)


def boundary(disable_numbers: bool = False) -> str:
    return NO_NUMBERS_BOUNDARY if disable_numbers else DEFAULT_BOUNDARY


def split_text(token: Column, disable_numbers: bool = False) -> Column:
    """Non-empty pieces of one token text, in order."""
    parts = F.split(F.coalesce(token, F.lit("")), boundary(disable_numbers), -1)
    return F.filter(parts, lambda p: F.length(p) > 0)


def _pieces_batch(words: pa.ListArray, begins: pa.ListArray, boundaries: re.Pattern) -> pa.ListArray:
    """The pieces of each row's tokens, given by their texts and begins.

    Most tokens are one piece: only those with a capital or a digit behind their
    first character are looked at one by one.
    """
    sizes = pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False)
    tokens, starts = pc.fill_null(words.flatten(), ""), begins.flatten()
    counts = np.minimum(pc.utf8_length(tokens).to_numpy(zero_copy_only=False), 1).astype(np.int64)
    mixed = np.flatnonzero(pc.match_substring_regex(tokens, "(?s).[A-Z0-9]").to_numpy(zero_copy_only=False))
    split = [[p for p in boundaries.split(token) if p] for token in tokens.take(pa.array(mixed)).to_pylist()]
    counts[mixed] = [len(parts) for parts in split]

    token = np.repeat(np.arange(len(tokens)), counts)
    source = token.copy()
    several = np.zeros(len(tokens), bool)
    several[mixed] = True
    source[several[token]] = len(tokens) + np.arange(counts[mixed].sum())
    pieces = pa.concat_arrays([tokens, pa.array([p for parts in split for p in parts], tokens.type)]).take(pa.array(source))

    lengths = pc.utf8_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
    before = np.cumsum(lengths) - lengths
    filled = counts[counts > 0]
    offsets = before - np.repeat(before[np.cumsum(filled) - filled], filled)
    begin = pc.add(starts.take(pa.array(token)), pa.array(offsets, pa.int32()))
    end = pc.add(begin, pa.array(lengths - 1, pa.int32()))
    ordinals = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    structs = pa.StructArray.from_arrays([pieces, begin, end, pa.array(ordinals[token], pa.int32())], names=PIECE.names)
    ends = np.r_[0, np.cumsum(counts)][np.r_[0, np.cumsum(sizes)]]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs)


def split_tokens(tokens: Column, disable_numbers: bool = False) -> Column:
    """Pieces of every token annotation of a column, flattened in order.

    Each is a ``struct<piece, begin, end, parent>``.  A piece begins at the token's
    begin plus its offset in the token and ends at begin + length - 1; the token's
    own end is not used.  Only ``token`` annotations are split; ``parent`` is the
    0-based ordinal among them, so an empty token still uses up its ordinal.
    """
    boundaries = re.compile(boundary(disable_numbers))

    @F.arrow_udf(T.ArrayType(PIECE))
    def _split(words: pa.Array, begins: pa.Array) -> pa.Array:
        return _pieces_batch(words, begins, boundaries)

    toks = A.of_type(tokens, A.TOKEN)
    return _split(toks["result"], toks["begin"])


def split_spans(spans: Column, disable_numbers: bool = False) -> Column:
    """Pieces of an array of ``struct<begin, end, result>`` token spans.

    Spark runs this in the same pass as the function that finds the spans.
    """
    boundaries = re.compile(boundary(disable_numbers))

    @F.arrow_udf(T.ArrayType(PIECE))
    def _split(spans: pa.Array) -> pa.Array:
        found = spans.flatten()
        ends = pa.array(np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(spans), 0))], pa.int32())
        words, begins = (pa.ListArray.from_arrays(ends, pc.struct_field(found, name)) for name in ("result", "begin"))
        return _pieces_batch(words, begins, boundaries)

    return _split(spans)


def pieces_to_annotations(pieces: Column) -> Column:
    """Piece structs as token annotations whose metadata holds only the
    parent ordinal under key ``token``."""
    return F.transform(
        pieces,
        lambda p: A.annotation(
            A.TOKEN,
            p["begin"],
            p["end"],
            p["piece"],
            F.create_map(F.lit("token"), p["parent"].cast("string")),
        ),
    )

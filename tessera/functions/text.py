"""Sentence and token boundaries with character spans.

Spark has no built-in that returns regex match offsets, so span finding is the
one step done in Python: Arrow-batched UDFs that receive a whole Arrow column
of texts per call and return list-of-struct arrays.  There is no shuffle and no
per-row JVM/Python round trip.  Camel-case splitting can follow in the
same pass; punctuation cleaning and numbering are native Spark.

Rules
-----
* White space is exactly space, tab, LF, VT, FF and CR (not no-break spaces).
* Tokens: split at white space; in each chunk a leading run of edge characters
  is one token, a trailing run is one token, and the part from the first to the
  last non-edge character is one token, whatever it contains.  A chunk made
  only of edge characters is one token.
* Sentences end after ``.``, ``!`` or ``?`` followed by white space or the end
  of the text, and after ``).`` followed by a letter.  The terminator stays
  with its sentence, an unterminated tail is a sentence, each sentence is
  trimmed of white space and empty ones are dropped.
* Offsets count code points, 0-based, end inclusive.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space that separates tokens: space, tab, LF, VT, FF, CR.
WHITESPACE = " \t\n\x0b\x0c\r"
# Edge characters that detach from the start and end of a chunk.
EDGE_CHARS = ".,;:!?*-()\"'"

_WS_CLASS = r" \t\n\x0b\x0c\r"
_EDGE_CLASS = re.escape(EDGE_CHARS)

SPAN = T.StructType(
    [
        T.StructField("begin", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("result", T.StringType()),
    ]
)
SEGMENT_SPAN = T.StructType(SPAN.fields + [T.StructField("segment", T.IntegerType())])

# Java-regex form of "has a character that is not white space", for rlike.
NOT_BLANK_JAVA = r"[^ \t\n\x0B\f\r]"


def token_pattern(edge_chars: str = EDGE_CHARS) -> re.Pattern:
    """Token regex: a non-edge core (which may hold anything but white space
    between its first and last character), or a run of edge characters."""
    edge = re.escape(edge_chars) if edge_chars else ""
    core = f"[^{_WS_CLASS}{edge}]"
    if not edge:
        return re.compile(f"[^{_WS_CLASS}]+")
    return re.compile(f"{core}(?:[^{_WS_CLASS}]*{core})?|[{edge}]+")


_TOKEN_RE = token_pattern()
# Sentence ends: a terminator before white space or the end, or ")." before a letter.
_SENTENCE_END_RE = re.compile(rf"[.!?](?=[{_WS_CLASS}]|\Z)|(?<=\))\.(?=[^\W\d_])")


def is_not_blank(text: Column) -> Column:
    """True when the text is not null and has a non-white-space character."""
    return text.isNotNull() & text.rlike(NOT_BLANK_JAVA)


def sentence_bounds(text: str) -> list[tuple[int, int]]:
    """Half-open (start, stop) ranges of the trimmed, non-empty sentences."""
    out = []
    start = 0
    n = len(text)
    cuts = [m.end() for m in _SENTENCE_END_RE.finditer(text)]
    if not cuts or cuts[-1] < n:
        cuts.append(n)
    for stop in cuts:
        b, e = start, stop
        while b < e and text[b] in WHITESPACE:
            b += 1
        while e > b and text[e - 1] in WHITESPACE:
            e -= 1
        if e > b:
            out.append((b, e))
        start = stop
    return out


def _span_array(begins, ends, words, offsets, segments=None) -> pa.Array:
    fields = [
        pa.array(begins, pa.int32()),
        pa.array(ends, pa.int32()),
        pa.array(words, pa.string()),
    ]
    names = ["begin", "end", "result"]
    if segments is not None:
        fields.append(pa.array(segments, pa.int32()))
        names.append("segment")
    structs = pa.StructArray.from_arrays(fields, names=names)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def _tokens_in(text: str, start: int, stop: int, rx: re.Pattern, begins, ends, words, segments=None, seg=0):
    for m in rx.finditer(text, start, stop):
        begins.append(m.start())
        ends.append(m.end() - 1)
        words.append(m.group())
        if segments is not None:
            segments.append(seg)


def _token_spans_batch(texts: pa.Array, rx: re.Pattern = _TOKEN_RE) -> pa.Array:
    begins, ends, words, offsets = [], [], [], [0]
    for t in texts.to_pylist():
        if t:
            _tokens_in(t, 0, len(t), rx, begins, ends, words)
        offsets.append(len(begins))
    return _span_array(begins, ends, words, offsets)


def _sentence_spans_batch(texts: pa.Array) -> pa.Array:
    begins, ends, words, offsets = [], [], [], [0]
    for t in texts.to_pylist():
        if t:
            for b, e in sentence_bounds(t):
                begins.append(b)
                ends.append(e - 1)
                words.append(t[b:e])
        offsets.append(len(begins))
    return _span_array(begins, ends, words, offsets)


def _sentence_token_spans_batch(texts: pa.Array, rx: re.Pattern = _TOKEN_RE) -> pa.Array:
    begins, ends, words, segments, offsets = [], [], [], [], [0]
    for t in texts.to_pylist():
        if t:
            for i, (b, e) in enumerate(sentence_bounds(t)):
                _tokens_in(t, b, e, rx, begins, ends, words, segments, i)
        offsets.append(len(begins))
    return _span_array(begins, ends, words, offsets, segments)


def _sentence_token_counts_batch(texts: pa.Array, rx: re.Pattern = _TOKEN_RE) -> pa.Array:
    counts, offsets = [], [0]
    for t in texts.to_pylist():
        if t:
            for b, e in sentence_bounds(t):
                counts.append(sum(1 for _ in rx.finditer(t, b, e)))
        offsets.append(len(counts))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(counts, pa.int32()))


def _segment_token_spans_batch(texts: pa.Array, starts: pa.Array, labels: pa.Array, rx: re.Pattern) -> pa.Array:
    """Tokens of each segment text, shifted by the segment's begin offset and
    tagged with the segment's index and label."""
    begins, ends, words, segments, tags, offsets = [], [], [], [], [], [0]
    for seg_texts, seg_starts, seg_labels in zip(texts.to_pylist(), starts.to_pylist(), labels.to_pylist()):
        seg_labels = seg_labels or []
        for i, (t, s) in enumerate(zip(seg_texts or [], seg_starts or [])):
            if t:
                s = s or 0
                label = seg_labels[i] if i < len(seg_labels) else None
                for m in rx.finditer(t):
                    begins.append(m.start() + s)
                    ends.append(m.end() - 1 + s)
                    words.append(m.group())
                    segments.append(i)
                    tags.append(label)
        offsets.append(len(begins))
    structs = pa.StructArray.from_arrays(
        [
            pa.array(begins, pa.int32()),
            pa.array(ends, pa.int32()),
            pa.array(words, pa.string()),
            pa.array(segments, pa.int32()),
            pa.array(tags, pa.string()),
        ],
        names=["begin", "end", "result", "segment", "label"],
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def _segment_sentence_spans_batch(texts: pa.Array, starts: pa.Array) -> pa.Array:
    """Sentences of each segment text, shifted by the segment's begin offset."""
    begins, ends, words, offsets = [], [], [], [0]
    for seg_texts, seg_starts in zip(texts.to_pylist(), starts.to_pylist()):
        for t, s in zip(seg_texts or [], seg_starts or []):
            if t:
                s = s or 0
                for b, e in sentence_bounds(t):
                    begins.append(b + s)
                    ends.append(e - 1 + s)
                    words.append(t[b:e])
        offsets.append(len(begins))
    return _span_array(begins, ends, words, offsets)


@F.arrow_udf(T.ArrayType(SPAN))
def _token_spans_udf(texts: pa.Array) -> pa.Array:
    return _token_spans_batch(texts)


@F.arrow_udf(T.ArrayType(SPAN))
def _sentence_spans_udf(texts: pa.Array) -> pa.Array:
    return _sentence_spans_batch(texts)


@F.arrow_udf(T.ArrayType(SEGMENT_SPAN))
def _sentence_token_spans_udf(texts: pa.Array) -> pa.Array:
    return _sentence_token_spans_batch(texts)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _sentence_token_counts_udf(texts: pa.Array) -> pa.Array:
    return _sentence_token_counts_batch(texts)


def sentence_token_counts(text: Column) -> Column:
    """Number of tokens in each sentence of a text, in sentence order."""
    return _sentence_token_counts_udf(text)


def token_spans(text: Column) -> Column:
    """``array<struct<begin, end, result>>`` of the tokens of a whole text."""
    return _token_spans_udf(text)


def sentence_spans(text: Column) -> Column:
    """``array<struct<begin, end, result>>`` of the trimmed sentences of a text."""
    return _sentence_spans_udf(text)


def sentence_token_spans(text: Column) -> Column:
    """Tokens found inside each sentence, with spans in the whole text and the
    sentence ordinal as ``segment``; no token crosses a sentence boundary."""
    return _sentence_token_spans_udf(text)


LABELLED_SPAN = T.StructType(SEGMENT_SPAN.fields + [T.StructField("label", T.StringType())])


def segment_token_spans(
    segment_texts: Column, segment_begins: Column, segment_labels: Column, edge_chars: str = EDGE_CHARS
) -> Column:
    """Tokens of each segment (document or sentence) of an annotation column.

    Each output struct carries ``segment``, the index of the segment it came
    from, and ``label``, that segment's entry in ``segment_labels``.
    """
    rx = token_pattern(edge_chars)

    @F.arrow_udf(T.ArrayType(LABELLED_SPAN))
    def _udf(texts: pa.Array, starts: pa.Array, labels: pa.Array) -> pa.Array:
        return _segment_token_spans_batch(texts, starts, labels, rx)

    return _udf(segment_texts, segment_begins, segment_labels)


@F.arrow_udf(T.ArrayType(SPAN))
def _segment_sentence_spans_udf(texts: pa.Array, starts: pa.Array) -> pa.Array:
    return _segment_sentence_spans_batch(texts, starts)


def segment_sentence_spans(segment_texts: Column, segment_begins: Column) -> Column:
    """Sentences of every segment of an annotation column, spans in the whole text."""
    return _segment_sentence_spans_udf(segment_texts, segment_begins)


def token_texts(text: Column) -> Column:
    """Token texts only, natively (no spans): the cheap form for counting."""
    edge = r"\.,;:!?*\-()\"'"
    core = rf"[^ \t\n\x0B\f\r{edge}]"
    pattern = rf"{core}(?:[^ \t\n\x0B\f\r]*{core})?|[{edge}]+"
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)

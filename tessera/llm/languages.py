"""Language identification with interpolated Kneser-Ney character models.

Texts are reduced to lower-case letters with one space between words.  Each
language has a model of the next letter given the three before it; the language
that needs the fewest nats per letter wins.  A text that costs much more than
its language usually does is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import in_part, read, text_batches

ORDER = 4
DISCOUNT = 0.75
#: One labelled text in so many is not counted but shows what texts of its language cost.
CALIBRATION = 10
#: Languages with fewer texts need them all for the counts.
LEAST_TEXTS = 20
#: A text may cost this many times what the dearest hundredth of its language costs.
TOLERANCE = 1.5
#: Sequences that a task holds before it adds them up.
HELD_GRAMS = 1_000_000
UNDETERMINED = "und"
BLOCK_CHARS = 1 << 18
_NOT_LETTERS = regex.compile(r"\P{L}+")


def letters(text: str | None) -> str:
    """Lower-case letters of a text, one space between and around words; empty without letters."""
    words = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return f" {words} " if words else ""


def grams(text: str) -> np.ndarray:
    """Sequences of four characters as 64-bit numbers, 16 bits each, the last one lowest.

    The text is padded in front, so there is one for each character but the first.
    """
    codes = np.frombuffer(("  " + text).encode("utf-32-le"), np.uint32).astype(np.uint64) & np.uint64(0xFFFF)
    count = len(codes) - ORDER + 1
    out = np.zeros(max(count, 0), np.uint64)
    for j in range(ORDER):
        out = (out << np.uint64(16)) | codes[j : j + count] if count > 0 else out
    return out


def gram_totals(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sequences of a text and their counts, in blocks so that long texts fit."""
    starts = range(0, max(len(text), 1), BLOCK_CHARS)
    found = [np.unique(grams(text[at : at + BLOCK_CHARS]), return_counts=True) for at in starts]
    if len(found) == 1:
        return found[0]
    return _sum(np.concatenate([g for g, _ in found]), np.concatenate([n for _, n in found]))


def _sum(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, place = np.unique(keys, return_inverse=True)
    return unique, np.bincount(place, weights=counts, minlength=len(unique)).astype(np.int64)


def count_grams(documents: DataFrame) -> DataFrame:
    """``lang, gram, n`` over all ``lang, text`` rows, added up per batch before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        size = 0

        def add_up() -> int:
            for lang, parts in held.items():
                if len(parts) > 1:
                    held[lang] = [_sum(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))]
            return sum(len(keys) for parts in held.values() for keys, _ in parts)

        def flush() -> Iterator[pa.RecordBatch]:
            add_up()
            for lang, [(keys, counts)] in held.items():
                columns = [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys, counts = gram_totals(letters(text.as_py()))
                held.setdefault(lang, []).append((keys, counts))
                size += len(keys)
                if size > HELD_GRAMS:
                    size = add_up()
                    if size > HELD_GRAMS // 2:
                        yield from flush()
                        size = 0
        yield from flush()

    rows = documents.where("lang is not null and text is not null").select("lang", "text")
    return rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Log-probabilities in sorted arrays, one for each number of letters.

    ``keys[k]`` are the sorted sequences of k+1 letters seen in any language,
    ``scores[k]`` their log-probability in each language, ``backoff[k]`` the
    log-weight that a sequence, as context, leaves to shorter contexts.
    """

    languages: list[str]
    keys: list[np.ndarray]
    scores: list[np.ndarray]
    backoff: list[np.ndarray]
    unseen: float
    typical: np.ndarray
    spread: np.ndarray
    limits: np.ndarray

    def score(self, sequences: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log-probability of the last letter of each sequence, by language."""
        if order == 0:
            return np.full((len(sequences), len(self.languages)), self.unseen)
        keys = self.keys[order - 1]
        at = np.minimum(np.searchsorted(keys, sequences), len(keys) - 1)
        out = self.scores[order - 1][at].astype(np.float64)
        missing = np.flatnonzero(keys[at] != sequences)
        if len(missing):
            shorter = sequences[missing] & np.uint64((1 << 16 * (order - 1)) - 1)
            rest = self.score(shorter, order - 1)
            if order > 1:
                contexts = self.keys[order - 2]
                context = sequences[missing] >> np.uint64(16)
                near = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
                rest = rest + np.where((contexts[near] == context)[:, None], self.backoff[order - 2][near], 0.0)
            out[missing] = rest
        return out

    def judge(self, text: str | None) -> tuple[str, float, float | None, bool]:
        """Language, score from 0 to 1, nats per letter, and whether the text is rejected."""
        reduced = letters(text)
        if not reduced or not self.languages:
            return UNDETERMINED, 0.0, None, True
        sequences, counts = gram_totals(reduced)
        total = counts.sum()
        cost = -(counts @ self.score(sequences)) / total
        best = int(np.argmin(cost))
        # How far the winner stands out, as if over a text of 100 letters at most.
        share = 1.0 / np.exp((cost[best] - cost) * min(total, 100)).sum()
        limit = self.limits[best] + 3 * self.spread[best] / np.sqrt(total)
        return self.languages[best], float(share), float(cost[best]), bool(cost[best] > limit)


def build_model(counts: pd.DataFrame) -> LanguageModel:
    """Interpolated Kneser-Ney estimates from ``lang, gram, n`` rows.

    The longest sequences use their counts; shorter ones use the number of
    different letters seen in front of them.
    """
    languages = sorted(counts["lang"].unique())
    tables = []
    for language in languages:
        own = counts[counts["lang"] == language].sort_values("gram")
        keys = own["gram"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        levels = [(keys[order], own["n"].to_numpy(np.float64)[order])]
        for k in range(ORDER - 1, 0, -1):
            shorter = levels[0][0] & np.uint64((1 << 16 * k) - 1)
            unique, types = np.unique(shorter, return_counts=True)
            levels.insert(0, (unique, types.astype(np.float64)))
        tables.append(levels)
    count = len(languages)
    if not count:
        return LanguageModel([], [], [], [], 0.0, np.empty(0), np.empty(0), np.empty(0))
    # A sequence needs both its end and its beginning, the context, one level below.
    keys = [np.unique(np.concatenate([levels[-1][0] for levels in tables]))]
    for k in range(ORDER - 1, 0, -1):
        keys.insert(0, np.unique(np.concatenate([keys[0] & np.uint64((1 << 16 * k) - 1), keys[0] >> np.uint64(16)])))
    unseen = -np.log(len(keys[0]) + 1.0)
    scores, backoff = [], []
    for k in range(ORDER):
        shorter = keys[k] & np.uint64((1 << 16 * k) - 1) if k else keys[k]
        probability = np.zeros((len(keys[k]), count))
        weights = np.zeros((len(keys[k - 1]) if k else 1, count))
        for column, levels in enumerate(tables):
            own, n = levels[k]
            context = np.searchsorted(keys[k - 1], own >> np.uint64(16)) if k else np.zeros(len(own), np.int64)
            size = len(weights)
            totals = np.bincount(context, weights=n, minlength=size)
            kinds = np.bincount(context, minlength=size)
            with np.errstate(invalid="ignore", divide="ignore"):
                left = np.where(totals > 0, DISCOUNT * kinds / totals, 1.0)
                direct = np.maximum(n - DISCOUNT, 0) / totals[context]
            weights[:, column] = left
            probability[np.searchsorted(keys[k], own), column] = direct
        if k:
            below = np.exp(scores[k - 1][np.searchsorted(keys[k - 1], shorter)])
            probability += weights[np.searchsorted(keys[k - 1], keys[k] >> np.uint64(16))] * below
            backoff.append(np.log(weights))
        else:
            probability += weights * np.exp(unseen)
        scores.append(np.log(probability))
    typical, spread = np.zeros(count), np.zeros(count)
    for column, levels in enumerate(tables):
        own, n = levels[-1]
        cost = -scores[-1][np.searchsorted(keys[-1], own), column]
        typical[column] = (cost * n).sum() / n.sum()
        spread[column] = np.sqrt(((cost - typical[column]) ** 2 * n).sum() / n.sum())
    # Until texts show better: most of the way to the cost of a letter drawn from the language's own ones.
    limits = 0.2 * typical + 0.8 * np.log([len(levels[0][0]) + 1.0 for levels in tables])
    return LanguageModel(
        languages, keys, [s.astype(np.float32) for s in scores], [b.astype(np.float32) for b in backoff], unseen, typical, spread, limits
    )


def train(documents: DataFrame) -> LanguageModel:
    """Fit the models to all ``lang, text`` rows that have both.

    Every sequence counts, however rare.  Some texts of each language are left
    out of the counts, and their cost sets the limit for rejection.
    """
    text_batches(documents.sparkSession)
    labelled = documents.where("lang is not null and text is not null").select("lang", "text")
    drawn = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION)) == 0
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.count_if(drawn).alias("drawn")).collect()
    # Copies are drawn together; a language must not lose most of its texts.
    large = [row["lang"] for row in sizes if row["n"] >= LEAST_TEXTS and 0 < row["drawn"] <= row["n"] / 2]
    aside = drawn & F.col("lang").isin(large)
    model = build_model(count_grams(labelled.where(~aside)).toPandas())
    if large:
        judged = identify(labelled.where(aside), model).where("lang_pred = lang and nats_per_letter is not null")
        for row in judged.groupBy("lang").agg(F.percentile_approx("nats_per_letter", 0.99, 1000).alias("cost")).collect():
            model.limits[model.languages.index(row["lang"])] = TOLERANCE * row["cost"]
    return model


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred, score, nats_per_letter, rejected`` to rows with a ``text``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, nats_per_letter double, rejected boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            rows = [model.judge(text) for text in texts]
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "nats_per_letter", "rejected"])

    names = ["lang_pred", "score", "nats_per_letter", "rejected"]
    judged = documents.drop(*names).withColumn("_judged", judge("text"))
    return judged.select(*[c for c in judged.columns if c != "_judged"], *[F.col("_judged")[n].alias(n) for n in names])


def in_known_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows whose ``text`` fits a language of the model, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def fitting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not shared.value.judge(text.as_py())[3] for text in batch["text"]], pa.bool_()))

    return documents.mapInArrow(fitting, documents.schema)


def train_on_labelled(documents: DataFrame) -> LanguageModel:
    """Fit the models to four fifths of the labelled documents, by their ids."""
    return train(documents.where(~in_part(F.col("doc_id"), 5, 0)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document: ``doc_id, held_out, lang_pred, score``,
    then the cost per letter and whether the text fits no language.

    Null texts and texts without a letter are ``und`` with score 0 and count as
    rejected.  Held-out documents took no part in training.
    """
    documents = read(spark, folder, "documents")
    judged = identify(documents.select("doc_id", "text"), train_on_labelled(documents))
    held_out = F.coalesce(in_part(F.col("doc_id"), 5, 0), F.lit(False)).alias("held_out")
    return judged.select("doc_id", held_out, "lang_pred", "score", "nats_per_letter", "rejected")

"""Toxicity scores from a lexicon that tolerates misspelling.

Terms are learned from labelled documents.  A Levenshtein automaton runs along
the trie of the terms, so one pass over a word finds every term within the
allowed number of edits.  Each match counts by how reliable its term is and by
the words around it: a quoted or reported term weighs less than a direct one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import in_part, keep, read

#: A score from which a document counts as toxic.
THRESHOLD = 0.3
#: Words on each side of a match that are searched for signs of quotation.
WINDOW = 4
#: What a match is worth where quotation marks enclose it or reporting words stand near.
QUOTED_WEIGHT = 0.4
REPORTING = frozenset("said says wrote called quote quoted quoting term word slur insult dit mot sagte wort dijo palabra".split())
#: Terms are learned from about so many labelled documents at most, drawn by their ids.
LABELLED_DOCUMENTS = 200_000
#: Misspellings of a term count if this share of the documents with such words is toxic.
LEAST_CLOSE = 0.75
MOST_STATES = 200_000
REMEMBERED_WORDS = 300_000
LONGEST_REMEMBERED = 40
_WORD = re.compile(r"[^\W\d_]+")
_OPENING, _CLOSING = '"“„«‘', '"”“»’'


def edits_allowed(term: str) -> int:
    """Misspellings that still count as the term: none in short words."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class Lexicon:
    """Finds the most reliable term close to a word.

    ``terms`` maps each term to its weight and to that of its misspellings, 0 if
    they say nothing.  The
    states of automaton and trie together are made as words need them and
    shared by all words that begin alike; their number is bounded.
    """

    def __init__(self, terms: dict[str, tuple[float, float]]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.allowed: list[int] = [0]
        #: Most edits that any term below a node allows.
        self.below: list[int] = [0]
        self.exact = {term: weight for term, (weight, _) in terms.items()}
        self.misspelled = {term: weight for term, (_, weight) in terms.items()}
        for term, (_, fuzzy) in terms.items():
            allowed, node = edits_allowed(term) if fuzzy else 0, 0
            self.below[0] = max(self.below[0], allowed)
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.allowed.append(0)
                    self.below.append(0)
                node = self.children[node][letter]
                self.below[node] = max(self.below[node], allowed)
            self.term[node], self.allowed[node] = term, allowed
        self._reset()

    def _reset(self) -> None:
        self.states: dict[frozenset, int] = {}
        self.members: list[dict[int, int]] = []
        self.moves: list[dict[str, int]] = []
        self.found: list[str | None] = []
        self.seen: dict[str, str | None] = {}
        self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """The number of a set of (trie node, edits so far), letters missing from the word included."""
        queue = list(nodes.items())
        while queue:
            node, edits = queue.pop()
            if nodes.get(node, 99) < edits or edits >= self.below[node]:
                continue
            for child in self.children[node].values():
                if edits + 1 <= self.below[child] and nodes.get(child, 99) > edits + 1:
                    nodes[child] = edits + 1
                    queue.append((child, edits + 1))
        key = frozenset(nodes.items())
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(nodes)
            self.moves.append({})
            ends = [(e, -self.misspelled[self.term[n]], self.term[n]) for n, e in nodes.items() if self.term[n] and e <= self.allowed[n]]
            self.found.append(min(ends)[2] if ends else None)
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.below[node] and after.get(node, 99) > edits:
                after[node] = edits

        for node, edits in self.members[state].items():
            reach(node, edits + 1)  # a letter too many
            for own, child in self.children[node].items():
                reach(child, edits + (own != letter))
        self.moves[state][letter] = found = self._state(after)
        return found

    def closest(self, word: str) -> str | None:
        """The term that a word stands for: with the fewest edits, then the most reliable."""
        if word in self.exact:
            return word
        if word in self.seen:
            return self.seen[word]
        if len(self.members) > MOST_STATES or len(self.seen) > REMEMBERED_WORDS:
            self._reset()
        state = 0
        for letter in word:
            following = self.moves[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if not self.members[state]:
                break
        term = self.found[state]
        if len(word) <= LONGEST_REMEMBERED:
            self.seen[word] = term
        return term

    def match(self, word: str) -> float:
        """How surely a word is a term or a misspelling of one; 0 if it is neither."""
        term = self.closest(word)
        return 0.0 if term is None else self.exact[term] if term == word else self.misspelled[term]


def quoted(text: str, start: int, end: int) -> bool:
    """Whether a match is set in quotation marks or has a reporting word near it."""
    before, after = text[max(0, start - 60) : start], text[end : end + 60]
    if before.rstrip()[-1:] and before.rstrip()[-1] in _OPENING and after.lstrip()[:1] and after.lstrip()[0] in _CLOSING:
        return True
    near = _WORD.findall(before)[-WINDOW:] + _WORD.findall(after)[:WINDOW]
    return any(word in REPORTING for word in near)


def toxicity(text: str | None, lexicon: Lexicon, base: float) -> tuple[float, int]:
    """Score from 0 to 1 and number of matches; ``base`` is the score without a match."""
    lowered = (text or "").lower()
    clean, matches = 1.0 - base, 0
    words = set(_WORD.findall(lowered))
    hits = {word for word in words if lexicon.match(word)}
    if hits:
        for found in _WORD.finditer(lowered):
            if found[0] in hits:
                weight = lexicon.match(found[0])
                weight *= QUOTED_WEIGHT if quoted(lowered, found.start(), found.end()) else 1.0
                clean *= 1.0 - weight
                matches += 1
    return 1.0 - clean, matches


def labelled_texts(documents: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> DataFrame:
    """``doc_id, toxic`` of documents with different texts, about ``most`` at most.

    Texts that repeat word for word count once, with the label of the smallest id.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    count = labels.count()
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < int((1 << 32) * min(most / max(count, 1), 1.0))
    keys = documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("key"))
    # The labels are few enough for every executor, so neither ids nor texts move.
    first = keys.join(F.broadcast(labels.where(drawn)), "doc_id").groupBy("key").agg(F.min(F.struct("doc_id", "toxic")).alias("first"))
    return keep(first.select("first.*"), "labelled-texts")


def word_statistics(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``word, toxic, total``: documents that hold each word, among the ``labelled`` ones."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    return (
        documents.join(F.broadcast(labelled), "doc_id")
        .select(F.explode(words).alias("word"), "toxic")
        .where("word != ''")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("total"))
    )


def learn(documents: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> tuple[Lexicon, float]:
    """A lexicon, and the score of texts without a match, from ``doc_id, text`` and
    ``doc_id, toxic`` rows, of which about ``most`` are used.

    A term is a word whose documents are toxic far more often than chance allows
    among so many words.  Its misspellings count as far as the documents with
    words so close to it are toxic too.
    """
    labelled = labelled_texts(documents, labels, most)
    sizes = labelled.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("total")).first()
    if not sizes["toxic"]:
        return Lexicon({}), 0.01
    words = keep(word_statistics(documents, labelled), "word-statistics")
    rate = min(sizes["toxic"] / sizes["total"], 0.5)
    chance = math.log(max(words.count(), 1)) + 3
    share = F.col("toxic") / F.col("total")
    # Evidence against "as toxic as any document": a binomial tail bound.
    evidence = F.col("toxic") * F.log(share / rate) + F.when(
        share < 1, (F.col("total") - F.col("toxic")) * F.log((1 - share) / (1 - rate))
    ).otherwise(0.0)
    terms = words.where(
        (F.length("word") >= 3)
        & (share >= 0.6)
        & (evidence >= chance)
    ).toPandas()
    weights = {t.word: (t.toxic + 0.5) / (t.total + 1.0) for t in terms.itertuples()}
    shared = labelled.sparkSession.sparkContext.broadcast(Lexicon({word: (1.0, 1.0) for word in weights}))

    @F.pandas_udf("string")
    def misspelling_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for found in batches:
            yield pd.Series([None if word in weights else shared.value.closest(word) for word in found], dtype=object)

    close = (
        words.select(misspelling_of("word").alias("term"), "toxic", "total")
        .where("term is not null")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
        .collect()
    )
    close = {row["term"]: (row["toxic"] + 1) / (row["total"] + 2) for row in close}
    misspelled = {word: weight * close.get(word, 0.5) for word, weight in weights.items()}
    reliable = {word for word in weights if word not in close or close[word] >= LEAST_CLOSE}
    lexicon = {word: (weight, misspelled[word] if word in reliable else 0.0) for word, weight in weights.items()}
    return Lexicon(lexicon), min(0.1, 0.5 * rate)


def score(documents: DataFrame, lexicon: Lexicon, base: float) -> DataFrame:
    """Add ``score, matches`` to rows with a ``text``."""
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("score double, matches long")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([toxicity(text, shared.value, base) for text in texts], columns=["score", "matches"])

    judged = documents.drop("score", "matches").withColumn("_judged", judge("text"))
    return judged.select("*", "_judged.score", "_judged.matches").drop("_judged")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted, matches``.

    Learned from the labels of three quarters of the documents, by their ids.
    Null and empty texts have the score of texts without a match.
    """
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(in_part(F.col("doc_id"), 4, 2), F.lit(False))
    labels = read(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    lexicon, base = learn(documents, labels)
    return score(documents, lexicon, base).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "matches",
    )

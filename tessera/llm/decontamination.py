"""Finding benchmark questions in documents, even with other numbers and names.

Numbers, units and names become typed placeholders, so a question and its
re-parameterised copy have the same template.  Windows of templates are matched
by hash at every word, and items shorter than a window as a whole; each match is then laid over the document and compared word by word,
and the fillings of its placeholders must correspond one to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import bound, keep, read

WINDOW = 6
#: Share of an item's words that must stand in the document, in percent.
LEAST_COVER = 60
#: Most placeholders in a template that is looked up: slots alone say nothing, so
#: windows with more are looked up by their own words.
MOST_SLOTS = 3
#: Item windows are sent to every executor up to this number; more are joined by shuffle.
BROADCAST_WINDOWS = 500_000
SPACE = r"[\x20\x09-\x0D]+"
NUMBER, UNIT, NAME = "\u0001n", "\u0001u", "\u0001p"
_UNITS = "mm cm km kg mg ml kw kwh mph lbs lb oz ft hours? minutes? seconds? days? weeks? months? years? miles? met(?:er|re)s? lit(?:er|re)s? grams? dollars? euros? cents? percent"


def template_words(text: Column) -> Column:
    """Words of a text in lower case, with typed placeholders for numbers, units and names.

    No replacement touches white space, so places agree with ``raw_words``.  A
    name is a capitalised word right after a word that ends no sentence.
    """
    units = _UNITS.replace(" ", "|")
    out = F.regexp_replace(text, rf"(?i)(?<=\d[ ]?)(?:{units})\b", UNIT)
    out = F.regexp_replace(out, r"\p{Sc}?\d+(?:[.,:/]\d+)*%?", NUMBER)
    out = F.regexp_replace(out, r"(?<=[\p{Ll}\p{N},;] )\p{Lu}[\p{Ll}]+", NAME)
    return F.filter(F.split(F.lower(out), SPACE), lambda w: w != "")


def raw_words(text: Column) -> Column:
    """The words themselves, in lower case."""
    return F.filter(F.split(F.lower(text), SPACE), lambda w: w != "")


def _slots(window: Column) -> Column:
    return F.size(F.filter(window, lambda w: w.contains("\u0001")))


def _template_hash(words: Column, at: Column) -> Column:
    return F.xxhash64(F.slice(words, at, F.lit(WINDOW)))


def _raw_hash(raw: Column, at: Column, length: int) -> Column:
    return F.xxhash64(F.slice(raw, at, F.lit(length)), F.lit(length))


def _starts(words: Column, length: int) -> Column:
    """Where runs of ``length`` words begin; empty in shorter texts."""
    last = F.size(words) - length + 1
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _slot_heavy(words: Column) -> Column:
    """Where windows with more than ``MOST_SLOTS`` placeholders begin."""
    none = F.array().cast("array<int>")
    slots = F.filter(F.transform(words, lambda w, i: F.when(w.contains("\u0001"), i + 1)), lambda i: i.isNotNull())

    def around(slots: Column) -> Column:
        # A slot and the MOST_SLOTS after it, if they fit into one window.
        def windows(first: Column, n: Column) -> Column:
            last = F.get(slots, n + MOST_SLOTS)
            starts = F.sequence(F.greatest(last - WINDOW + 1, F.lit(1)), F.least(first, F.size(words) - WINDOW + 1))
            return F.when(last - first < WINDOW, starts).otherwise(none)

        return F.array_distinct(F.flatten(F.transform(slots, windows)))

    return F.when(F.size(words) >= WINDOW, bound(slots, around)).otherwise(none)


def _lookups(text: Column, short: list[int]) -> Column:
    """``struct<at, hash>`` of all that is looked up in a document.

    That is the template of every window, the own words of those full of
    placeholders, and those of every run as long as one of the short items.
    """

    def hashed(starts: Column, value) -> Column:
        return F.transform(starts, lambda i: F.struct(i.alias("at"), value(i).alias("hash")))

    def runs(raw: Column, length: int) -> Column:
        return hashed(_starts(raw, length), lambda i: _raw_hash(raw, i, length))

    def of(words: Column) -> Column:
        def heavy(starts: Column) -> Column:
            own = bound(raw_words(text), lambda raw: hashed(starts, lambda i: _raw_hash(raw, i, WINDOW)))
            return F.when(F.size(starts) > 0, own)

        found = [hashed(_starts(words, WINDOW), lambda i: _template_hash(words, i))]
        found.append(F.coalesce(bound(_slot_heavy(words), heavy), F.array().cast("array<struct<at:int,hash:bigint>>")))
        if short:
            found.append(bound(raw_words(text), lambda raw: F.concat(*[runs(raw, n) for n in short])))
        return F.concat(*found)

    return bound(template_words(text), of)


def _item_windows(items: DataFrame) -> DataFrame:
    """``item_id, item_at, hash`` of what is looked up of each item, once for each of its places."""
    # Within a sentence, an item's first word may pass for a name.
    inside = F.slice("inner_words", F.lit(2), F.greatest(F.size("inner_words") - 1, F.lit(0)))
    whole = items.select("item_id", "item_raw", F.explode(F.array("item_words", inside)).alias("words"))
    long = whole.select("*", F.explode(_starts(F.col("words"), WINDOW)).alias("item_at"))
    at = F.col("item_at")
    heavy = _slots(F.slice("words", at, F.lit(WINDOW))) > MOST_SLOTS
    key = F.when(heavy, _raw_hash(F.col("item_raw"), at, WINDOW)).otherwise(_template_hash(F.col("words"), at))
    short = items.where(F.size("item_raw").between(1, WINDOW - 1))
    key_of_short = F.xxhash64("item_raw", F.size("item_raw"))
    return long.select("item_id", "item_at", key.alias("hash")).unionByName(
        short.select("item_id", F.lit(1).alias("item_at"), key_of_short.alias("hash"))
    ).distinct()


def contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, n_matched, n_words, exact`` for each benchmark item that stands in a document.

    ``documents`` has ``doc_id, text`` and ``items`` ``item_id, text``.  An item
    counts if at least 60 % of its words stand in place and each filling of its
    placeholders always meets the same filling in the document and the other way
    round.  ``exact`` tells whether all fillings are equal.  Null and empty texts
    match nothing.  Items shorter than a window must stand there word for word.
    """
    items = keep(
        items.where("text is not null").select(
            "item_id",
            template_words(F.col("text")).alias("item_words"),
            raw_words(F.col("text")).alias("item_raw"),
            template_words(F.concat(F.lit("a "), F.col("text"))).alias("inner_words"),
        ),
        "benchmark",
    )
    windows = _item_windows(items)
    sizes = items.select(F.size("item_raw").alias("n")).where(F.col("n").between(1, WINDOW - 1)).distinct()
    short = sorted(row["n"] for row in sizes.collect())
    if windows.count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    found = (
        documents.where("text is not null")
        .select("doc_id", F.explode(_lookups(F.col("text"), short)).alias("w"))
        .select("doc_id", F.col("w.at").alias("at"), F.col("w.hash").alias("hash"))
        .join(windows, "hash")
        .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    found = keep(found, "benchmark-candidates")
    texts = documents.select("doc_id", "text").join(found.select("doc_id").distinct(), "doc_id")
    texts = texts.select("doc_id", template_words(F.col("text")).alias("doc_words"), raw_words(F.col("text")).alias("doc_raw"))
    laid = found.join(texts, "doc_id").join(items.drop("inner_words"), "item_id")
    size = F.size("item_words")
    # The item's own place in the document may begin before or end after it.
    skipped = F.greatest(-F.col("shift"), F.lit(0))

    shown = F.greatest(size - skipped, F.lit(0))

    def item(column: str) -> Column:
        return F.slice(F.col(column), skipped + 1, shown)

    def place(column: str) -> Column:
        return F.slice(F.col(column), F.greatest(F.col("shift"), F.lit(0)) + 1, shown)

    def compare(words: Column) -> Column:
        """Matching words and the different fillings of matching placeholders."""
        same = F.filter(words, lambda w: (w["template"] == w["found"]) | (w["asked"] == w["filled"]))
        pairs = lambda same: F.array_distinct(
            F.transform(
                F.filter(same, lambda w: w["template"].contains("\u0001")),
                lambda w: F.struct(w["asked"].alias("asked"), w["filled"].alias("filled")),
            )
        )
        return bound(same, lambda same: F.struct(F.size(same).alias("n_matched"), pairs(same).alias("pairs")))

    def one_to_one(pairs: Column) -> Column:
        sides = [F.size(F.array_distinct(F.transform(pairs, lambda p: p[side]))) for side in ("asked", "filled")]
        return (sides[0] == F.size(pairs)) & (sides[1] == F.size(pairs))

    words = F.arrays_zip(
        item("item_words").alias("template"), place("doc_words").alias("found"), item("item_raw").alias("asked"), place("doc_raw").alias("filled")
    )
    result = bound(
        bound(words, compare),
        lambda c: F.struct(
            c["n_matched"].alias("n_matched"),
            one_to_one(c["pairs"]).alias("consistent"),
            F.forall(c["pairs"], lambda p: p["asked"] == p["filled"]).alias("exact"),
        ),
    )
    return (
        laid.select("doc_id", "item_id", size.alias("n_words"), result.alias("r"))
        .groupBy("doc_id", "item_id", "n_words")
        .agg(F.max(F.when(F.col("r.consistent"), F.struct("r.n_matched", "r.exact"))).alias("r"))
        .where(100 * F.col("r.n_matched") >= LEAST_COVER * F.col("n_words"))
        .select("doc_id", "item_id", "r.n_matched", "n_words", "r.exact")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold an item of ``benchmark``, one row per document and item."""
    return contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))

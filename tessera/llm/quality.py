"""Quality rules: fixed limits, then outliers among the texts of one language and source.

Each text becomes a short vector of transformed statistics.  For each language
and source a minimum-covariance-determinant estimate finds the centre and
spread of the usual texts, undisturbed by the odd ones, and texts too far from
it by Mahalanobis distance are rejected.  Where a language and source have too few
texts for an estimate, that of the language serves, or else that of the whole table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import bound, keep, read

WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Share of each group that the estimate rests on.
CORE = 0.75
STEPS = 3
#: Squared distance beyond which a text is an outlier.  A normal spread would allow
#: about 40 (chi-square with 4 degrees of freedom), but real statistics have heavier
#: tails: prose with a repeated licence line reaches 200, tables and symbol noise begin at 400.
MOST_DISTANCE = 300.0
#: Smaller groups say too little about their spread; their texts are judged in a larger one.
LEAST_GROUP = 50
#: What makes a group: level 0 is one source of a language, 1 a language, 2 the whole table.
GROUP = ["level", "lang", "source"]
#: Up to this many group sizes are sent to every executor; more are joined by shuffle.
BROADCAST_GROUPS = 100_000
FEATURES = ["f0", "f1", "f2", "f3"]
_WORD = r"[^\x20\x09-\x0D]+"


def count_where(array: Column, condition) -> Column:
    return F.size(F.filter(array, condition)).cast("long")


def repeated_words(words: Column) -> Column:
    """How many words stand in windows of five that the text holds more than once.

    Windows are hashed and sorted with their places; equal neighbours are
    repeats.  Texts whose windows all differ, nearly all, need no sorting.
    """
    count = F.size(words) - (WINDOW_WORDS - 1)
    hashes = F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))

    def repeated(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(placed: Column) -> Column:
            def twin(x: Column, n: Column) -> Column:
                before = F.get(placed, n - 1)["h"] == x["h"]
                after = F.get(placed, n + 1)["h"] == x["h"]
                return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

            return F.sort_array(F.transform(F.filter(placed, twin), lambda x: x["i"]))

        def covered(at: Column) -> Column:
            # Each window adds five words, less what the next one covers too.
            steps = F.transform(at, lambda i, n: F.least(F.coalesce(F.get(at, n + 1) - i, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return bound(bound(placed, places), covered)

    some = F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(bound(hashes, repeated))
    return F.when(count > 1, some).otherwise(F.lit(0)).cast("long")


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` to rows with a ``text``."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return (
        documents.withColumn("_words", words)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"))
        .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"))
        .withColumn("n_dup_lines", bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("n_repeat_words", bound(F.col("_words"), repeated_words))
        .drop("_words")
    )


def _features() -> list[Column]:
    """Statistics on scales on which usual texts spread evenly."""
    words = F.greatest("n_words", F.lit(1)).cast("double")
    return [
        F.log(words),
        F.log(F.greatest("word_chars", F.lit(1)) / words),
        F.sqrt(F.col("n_symbols") / words),
        F.sqrt((F.col("n_repeat_words") + F.col("n_dup_lines")) / words),
    ]


def _same(a: str, b: str, columns: list[str]) -> Column:
    return reduce(lambda x, y: x & y, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in columns])


def _dealt(points: DataFrame) -> DataFrame:
    """Deal ``lang, source`` rows to all groups whose estimate they serve.

    ``judged`` marks the one row of each text that stands in its own group, the
    smallest that is large enough.  Languages and whole tables are groups only
    where some text needs them.
    """
    sizes = keep(points.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n")), "group-sizes")
    languages = sizes.groupBy("lang").agg(F.sum("n").alias("n_lang"), F.min("n").alias("least"))
    needs_all = not languages.where(F.col("n_lang") < LEAST_GROUP).isEmpty()
    own = F.when(F.col("n") >= LEAST_GROUP, 0).when(F.col("n_lang") >= LEAST_GROUP, 1).otherwise(2)
    levels = [
        F.when(F.col("n") >= LEAST_GROUP, 0),
        F.when((F.col("least") < LEAST_GROUP) & (F.col("n_lang") >= LEAST_GROUP), 1),
        F.lit(2 if needs_all else None).cast("int"),
    ]
    groups = sizes.alias("s").join(languages.alias("l"), _same("s", "l", ["lang"]))
    groups = groups.select("s.lang", "s.source", own.alias("own"), F.array_compact(F.array(*levels)).alias("levels"))
    if sizes.count() <= BROADCAST_GROUPS:
        groups = F.broadcast(groups)
    dealt = points.alias("p").join(groups.alias("g"), _same("p", "g", ["lang", "source"])).select("p.*", "g.own", F.explode("g.levels").alias("level"))
    return (
        dealt.withColumn("judged", F.col("level") == F.col("own"))
        .withColumn("lang", F.when(F.col("level") < 2, F.col("lang")))
        .withColumn("source", F.when(F.col("level") < 1, F.col("source")))
        .drop("own")
    )


def _estimate(points: DataFrame, weight: Column) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group's points with weight 1.

    Sums are partial before the shuffle, so one group may hold most rows.  A
    small ridge keeps constant statistics from making the matrix singular; it is
    wider in a table of fewer than ``LEAST_GROUP`` texts, whose spread is uncertain.
    """
    n = F.greatest(F.sum(weight), F.lit(1.0))
    sums = [F.sum(weight * F.col(f)).alias(f"s_{f}") for f in FEATURES]
    size = len(FEATURES)
    products = [
        F.sum(weight * F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"p{i}{j}") for i in range(size) for j in range(i + 1)
    ]
    out = points.groupBy(*GROUP).agg(n.alias("core"), F.count(F.lit(1)).alias("members"), *sums, *products)
    for i, f in enumerate(FEATURES):
        out = out.withColumn(f"m{i}", F.col(f"s_{f}") / F.col("core"))
    ridge = 1e-3 * F.greatest(LEAST_GROUP / F.col("members"), F.lit(1.0))
    for j in range(size):
        for i in range(j, size):
            value = F.col(f"p{i}{j}") / F.col("core") - F.col(f"m{i}") * F.col(f"m{j}") + (ridge if i == j else F.lit(0.0))
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(value, F.lit(1e-6))) if i == j else value / F.col(f"l{j}{j}"))
    kept = [f"m{i}" for i in range(size)] + [f"l{i}{j}" for i in range(size) for j in range(i + 1)]
    return out.select(*GROUP, *kept)


def _distance(points: DataFrame, estimate: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance of each point to its group's centre."""
    same = _same("p", "e", GROUP)
    out = points.alias("p").join(estimate.alias("e"), same).select("p.*", *[F.col(f"e.{c}") for c in estimate.columns[len(GROUP) :]])
    squares = []
    for i, f in enumerate(FEATURES):
        value = F.col(f) - F.col(f"m{i}")
        for k in range(i):
            value = value - F.col(f"l{i}{k}") * F.col(f"y{k}")
        out = out.withColumn(f"y{i}", value / F.col(f"l{i}{i}"))
        squares.append(F.col(f"y{i}") * F.col(f"y{i}"))
    return out.withColumn("distance", reduce(lambda a, b: a + b, squares))


def outlier_distances(points: DataFrame, steps: int = STEPS) -> DataFrame:
    """Add ``distance``, from the centre of its group, to rows with ``lang, source`` and features.

    The first core of a group are the texts nearest to its medians.  Each step
    estimates centre and covariance from the core and takes the nearest texts
    as the next one, which never makes the covariance larger.
    """
    names = [c for c in points.columns if c not in GROUP]
    points = keep(_dealt(points), "comparison-groups")
    columns = points.columns
    medians = points.groupBy(*GROUP).agg(*[F.percentile_approx(f, 0.5, 1000).alias(f"c_{f}") for f in FEATURES])
    same = _same("p", "c", GROUP)
    centred = points.alias("p").join(medians.alias("c"), same)
    first = reduce(lambda a, b: a + b, [F.pow(F.col(f"p.{f}") - F.col(f"c.c_{f}"), 2) for f in FEATURES])
    current = centred.select("p.*", first.alias("distance"))
    for step in range(steps + 1):
        limits = current.groupBy(*GROUP).agg(F.percentile_approx("distance", CORE, 1000).alias("core_limit"))
        same = _same("p", "c", GROUP)
        marked = current.alias("p").join(limits.alias("c"), same).select("p.*", "c.core_limit")
        weight = F.when(F.col("distance") <= F.col("core_limit"), 1.0).otherwise(0.0)
        estimate = _estimate(marked.withColumn("_w", weight), F.col("_w"))
        current = keep(_distance(points.select(*columns), estimate).select(*columns, "distance"), "outliers")
    # The core is tighter than the whole group; scale so that the median is that of chi-square with 4 degrees.
    scale = current.groupBy(*GROUP).agg((F.percentile_approx("distance", 0.5, 1000) / 3.357).alias("scale"))
    same = _same("p", "c", GROUP)
    return current.where("judged").alias("p").join(scale.alias("c"), same).select(
        *[f"p.{c}" for c in names], (F.col("p.distance") / F.greatest("c.scale", F.lit(1.0))).alias("distance")
    )


def judge_quality(documents: DataFrame) -> DataFrame:
    """Statistics and verdict of each row with ``doc_id, text, lang, source``.

    ``base_failed`` marks texts with fewer than 10 words or with more than a
    fifth of their words in repeated windows.  The others are kept unless they
    are outliers of their group; a null language or source is a group of its own.
    Every text is judged, however few there are of its source or language.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counted = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    measured = text_statistics(documents.select("doc_id", "text", "lang", "source")).withColumn("base_failed", failed)
    table = keep(measured.select(*counted, "lang", "source", *[f.alias(n) for f, n in zip(_features(), FEATURES)]), "quality")
    passed = outlier_distances(table.where(~F.col("base_failed")))
    judged = passed.select(*counted, (F.col("distance") <= MOST_DISTANCE).alias("kept"), "distance")
    rest = table.where("base_failed").select(*counted, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    return judged.unionByName(rest)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it is worth keeping."""
    return judge_quality(read(spark, folder, "documents"))

"""Quality rules: repetition limits and the divergence of a text from its language.

Histograms of character classes and of common words are compared with those of
each language over the whole corpus by the Jensen-Shannon distance. A text is
judged by the language it is nearest to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.storage import SPACE_PATTERN, WORD_PATTERN, read_table, stored, text_or_empty

#: Frequent words of the languages compared.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "der", "die", "und", "den", "von", "das", "mit",
    "de", "la", "le", "et", "les", "des", "que", "el", "en", "y", "los", "un",
)
#: Character classes that are counted; the rest are small letters and marks.
CLASSES = {"capitals": r"\p{Lu}+", "digits": r"\p{Nd}+", "punctuation": r"\p{P}+", "symbols": r"\p{S}+"}
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 5
#: Texts with fewer words are not compared.
LEAST_WORDS = 50
#: The greatest distances that pass. Nine in ten texts of each language lie below 0.09 and 0.18;
#: a text without any common word lies at 0.26 or more from the common words.
MOST_CLASSES, MOST_COMMON = 0.25, 0.25


def _removed(text: Column, pattern: str) -> Column:
    """Number of characters that match."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def _repeated_words(words: DataFrame) -> DataFrame:
    """``n_repeat_words``: the words in windows of five that the text has more than once.

    Windows are compared by 64-bit hashes. Only texts with a repeated one have
    their windows sorted, so that equal ones meet.
    """
    window = F.transform(
        F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]),
    )
    hashed = words.withColumn("_windows", F.when(F.col("n_words") >= WINDOW, window)).drop("_words")
    ordered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    hashed = hashed.withColumn("_ordered", F.when(repeats, ordered)).drop("_windows")
    same = lambda x, i: (F.get("_ordered", i - 1)["h"] == x["h"]) | (F.get("_ordered", i + 1)["h"] == x["h"])
    places = F.sort_array(F.transform(F.filter("_ordered", lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"]))
    hashed = hashed.withColumn("_places", places).drop("_ordered")
    reach = F.transform("_places", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_places", i + 1) - p, F.lit(WINDOW))))
    total = F.aggregate(reach, F.lit(0), lambda a, b: a + b)
    return hashed.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("_places")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and the counts that the rules use, for every row of ``docs``; a null text is empty."""
    text = F.col("_text")
    word = r"(?<![^\x20\x09-\x0D])(" + "|".join(COMMON_WORDS) + r")(?![^\x20\x09-\x0D])"
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counted = docs.select("doc_id", "lang", text_or_empty().alias("_text")).select(
        "doc_id", "lang",
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)).alias("_words"),
        F.length(text).cast("long").alias("n_chars"),
        _removed(text, SPACE_PATTERN).alias("n_spaces"),
        _removed(text, SYMBOLS).alias("n_symbols"),
        lines.alias("_lines"),
        *[_removed(text, pattern).alias(name) for name, pattern in CLASSES.items()],
        F.concat(F.lit(" "), F.array_join(F.regexp_extract_all(F.lower(text), F.lit(word), F.lit(1)), "  "), F.lit(" ")).alias("_common"),
    )
    counted = counted.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.col("n_chars") - F.col("n_spaces"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    }).drop("_lines")
    counted = _repeated_words(counted)
    letters = F.col("n_chars") - sum(map(F.col, CLASSES), F.col("n_spaces"))
    found = [(F.length("_common") - F.length(F.replace("_common", F.lit(f" {w} "), F.lit("")))) / (len(w) + 2) for w in COMMON_WORDS]
    known = sum(found, F.lit(0.0))
    return counted.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.array(*[F.col(c).cast("double") for c in ("n_spaces", *CLASSES)], letters.cast("double")).alias("classes"),
        F.array(*found, F.col("n_words") - known).alias("common"),
    )


def language_references(counted: DataFrame) -> list[tuple[list[float], list[float]]]:
    """The two histograms of each language, summed over all its texts: one row for each language."""
    sizes = {"classes": len(CLASSES) + 2, "common": len(COMMON_WORDS) + 1}
    sums = [F.sum(F.get(name, F.lit(i))).alias(f"{name}{i}") for name, size in sizes.items() for i in range(size)]
    found = []
    for row in counted.where("lang is not null and n_words > 0").groupBy("lang").agg(*sums).collect():
        shares = []
        for name, size in sizes.items():
            values = [row[f"{name}{i}"] for i in range(size)]
            shares.append([v / sum(values) for v in values])
        found.append(tuple(shares))
    return found


def divergence(counts: Column, total: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance, from 0 to 1, between an array of counts with its sum and the shares of a reference."""

    def term(p: Column, q: Column) -> Column:
        half = (p + q) / 2
        one = lambda x: F.when(x > 0, x * F.log2(x / half)).otherwise(0.0)
        return (one(p) + one(q)) / 2

    terms = F.zip_with(counts, F.array(*map(F.lit, reference)), lambda c, q: term(c / total, q))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)))


def judge_quality(docs: DataFrame, least_words: int = LEAST_WORDS, most_classes: float = MOST_CLASSES, most_common: float = MOST_COMMON) -> DataFrame:
    """The counts of every row of ``docs`` with ``distance``, ``base_failed`` and ``kept``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``. A text fails with fewer than 10
    words or with more than a fifth of its words in repeated windows. Others are
    kept if they have fewer than ``least_words`` words or if both their character
    classes and their common words are within their limits for one language;
    without any labelled text all of them are. ``distance`` is the mean of the two
    distances for the nearest language.
    """
    counted = stored(text_statistics(docs), "quality-counts")
    distances = [
        F.struct(
            divergence(F.col("classes"), F.col("word_chars") + F.get("classes", F.lit(0)), classes).alias("classes"),
            divergence(F.col("common"), F.col("n_words"), common).alias("common"),
        )
        for classes, common in language_references(counted)
    ]
    compared = counted.withColumn("_distances", F.when(F.col("n_words") >= least_words, F.array(*distances))) if distances else (
        counted.withColumn("_distances", F.lit(None).cast("array<struct<classes:double,common:double>>"))
    )
    nearest = F.array_min(F.transform("_distances", lambda d: (d["classes"] + d["common"]) / 2))
    near = F.exists("_distances", lambda d: (d["classes"] <= most_classes) & (d["common"] <= most_common))
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    judged = compared.withColumns({"distance": nearest, "base_failed": failed})
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(near, F.lit(True))).drop("_distances")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts and whether it passes the quality rules."""
    return judge_quality(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )

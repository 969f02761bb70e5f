"""Language identification by sparse multinomial logistic regression.

A text becomes a TF-IDF vector of hashed character 1- to 3-grams. The weights are
learned with the follow-the-regularised-leader rule under an elastic-net
penalty, which leaves most of them at zero, and a temperature fitted on texts
kept apart turns the scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.storage import bound_batches, read_table
from monthcast.session import ship_package

#: Hashed n-gram features: 2 ** BUCKET_BITS.
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and counts of a text's n-grams; empty without a letter.

    Characters other than letters count as one boundary sign, so digits, links
    and punctuation say nothing about the language.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letters = _letter_table()[points]
    if not letters.any():
        return np.empty(0, np.int64), np.empty(0)
    one = np.where(letters, points, 0).astype(np.uint32)
    two = one[:-1] * np.uint32(0x9E3779B1) + one[1:] + np.uint32(1)
    three = two[:-1] * np.uint32(0x85EBCA77) + one[2:] + np.uint32(2)
    hashed = np.concatenate([one, two, three]) * np.uint32(0xC2B2AE3D)
    hashed ^= hashed >> np.uint32(15)
    counts = np.bincount((hashed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found].astype(float)


@dataclass
class LanguageModel:
    """Learned languages, their weights (language x feature), feature weights and temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found, counts = gram_counts(text)
        values = (1 + np.log(counts)) * self.idf[found]
        return found, values / max(np.sqrt((values**2).sum()), 1e-12)

    def probabilities(self, found: np.ndarray, values: np.ndarray) -> np.ndarray:
        scores = (self.weights[:, found] @ values + self.bias) / self.temperature
        scores = np.exp(scores - scores.max())
        return scores / scores.sum()

    def predict(self, text: str | None) -> tuple[str, float]:
        found, values = self.vector(text or "")
        if not len(found):
            return UNKNOWN, 0.0
        p = self.probabilities(found, values)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts and, for each feature, of those that have it, over every row of ``texts``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen[gram_counts(text or "")[0]] += 1
            rows += len(batch)
        seen[BUCKETS] = rows
        kept = np.flatnonzero(seen)
        yield pd.DataFrame({"feature": kept, "n": seen[kept]})

    summed = texts.select("text").mapInPandas(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS + 1, np.int64)
    for row in summed.collect():  # at most one row for each feature
        total[row["feature"]] = row["n"]
    return int(total[BUCKETS]), total[:BUCKETS]


def labelled_sample(texts: DataFrame, per_language: int) -> list[tuple[str, str]]:
    """About ``per_language`` texts of each language, chosen by a hash of the id; all where there are fewer."""
    sizes = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not sizes:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col("doc_id")), F.lit(1 << 30)) / float(1 << 30)
    rows = texts.where(draw < share[F.col("lang")]).select("doc_id", "lang", "text").collect()
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"], r["lang"], r["text"] or ""))
    return [(r["lang"], r["text"] or "") for r in rows]


def fit(sample: list[tuple[str, str]], idf: np.ndarray, epochs: int = 4, rate: float = 0.5,
        l1: float = 0.02, l2: float = 0.01, seed: int = 7) -> LanguageModel:
    """Follow-the-regularised-leader over the sample; every fifth text is kept apart to fit the temperature."""
    languages = sorted({lang for lang, _ in sample})
    shape = (len(languages), BUCKETS + 1)  # the last feature is the bias
    model = LanguageModel(languages, np.zeros(shape)[:, :-1], np.zeros(len(languages)), idf)
    vectors = [(languages.index(lang), *model.vector(text)) for lang, text in sample]
    vectors = [v for v in vectors if len(v[1])]
    order = np.random.default_rng(seed).permutation(len(vectors))
    apart, used = order[::5], [i for k, i in enumerate(order) if k % 5]

    z, n = np.zeros(shape), np.zeros(shape)

    def leader(columns: np.ndarray) -> np.ndarray:
        zs = z[:, columns]
        return np.where(np.abs(zs) <= l1, 0, (np.sign(zs) * l1 - zs) / ((1 + np.sqrt(n[:, columns])) / rate + l2))

    for _ in range(epochs):
        for i in used:
            y, found, values = vectors[i]
            columns, x = np.append(found, BUCKETS), np.append(values, 1.0)
            w = leader(columns)
            scores = w @ x
            p = np.exp(scores - scores.max())
            p /= p.sum()
            p[y] -= 1
            g = p[:, None] * x
            old = n[:, columns]
            new = old + g * g
            z[:, columns] += g - (np.sqrt(new) - np.sqrt(old)) / rate * w
            n[:, columns] = new
    weights = leader(np.arange(BUCKETS + 1))
    model.weights, model.bias = weights[:, :-1].astype(np.float32), weights[:, -1]

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -sum(np.log(max(model.probabilities(f, v)[y], 1e-12)) for y, f, v in (vectors[i] for i in apart))

    model.temperature = min(np.geomspace(0.05, 5, 25), key=loss) if len(apart) else 1.0
    return model


def train(docs: DataFrame, per_language: int = 1000) -> LanguageModel:
    """A model from the rows of ``docs`` (``doc_id``, ``text``, ``lang``) whose language is known.

    Document frequencies cover all of these rows; the weights are fitted on a
    sample bounded by ``per_language``. Without any labelled row the model knows
    no language and calls every text ``und``.
    """
    ship_package(docs.sparkSession)
    bound_batches(docs.sparkSession)
    known = docs.where("lang is not null")
    rows, frequency = document_frequencies(known)
    idf = np.log((1 + rows) / (1 + frequency)) + 1
    return fit(labelled_sample(known, per_language), idf)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from ``text`` alone.

    A null text, an empty one and one without letters are ``und`` with score 0.
    Columns that bear the new names are replaced.
    """
    bound_batches(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        found = [model.predict(t) if model.languages else (UNKNOWN, 0.0) for t in text]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    found = docs.select(F.struct(*names).alias("doc"), predict("text").alias("found"))
    return found.select("doc.*", "found.lang_pred", "found.score")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, never learned from; a null id counts as an empty string."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language and the model's confidence, with the quarter kept out of training marked."""
    docs = read_table(spark, root, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    marked = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return with_language(marked, model).select("doc_id", "held_out", "lang_pred", "score")


def keep_known_languages(docs: DataFrame, least_score: float = 0.4) -> DataFrame:
    """The rows of ``docs`` whose language the model recognises with at least ``least_score``.

    Null texts and those without letters go. Repeated rows stay, as do all columns,
    whatever their names.
    """
    model = train(docs.where(~held_out(F.col("doc_id"))))
    named = with_language(docs.select(F.struct(*docs.columns).alias("_doc"), "text"), model)
    return named.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).select("_doc.*")

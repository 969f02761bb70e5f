"""Personal data by rules and a semi-Markov conditional random field.

Addresses, card and phone numbers in their usual forms are found by patterns and
checks. The field then looks at runs of words with digits or an @: it scores
whole candidate spans of up to five words for each type and chooses borders and
types together, which also finds forms that the patterns miss.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.storage import bound_batches, read_table
from monthcast.session import ship_package

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")  # a match never starts within a number
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right counts twice, its digits summed."""
    odd = sum(map(int, digits[-1::-2]))
    even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (odd + even) % 10 == 0


def low_parts(text: str) -> bool:
    return all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in text.split("."))


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches, found from each @ outwards, so that long runs of letters are read once."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            last = domain.end()
            found.append((start, last))
        at = text.find("@", at + 1)
    return found


def known_spans(text: str) -> list[Span]:
    """All spans that patterns and checks find, by start and then kind."""
    found = [(a, 0, b) for a, b in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if low_parts(m[0])]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = NOT_DIGITS.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


WORD = re.compile(r"[+(]?[\w@.%+()/-]*[\d@][\w@.%+()/-]*")  # has a digit or an @
MOST_WORDS = 5
FEATURES = 17


def runs(text: str) -> list[list[tuple[int, int]]]:
    """Groups of neighbouring words with a digit or an @, without the full stop after them."""
    found: list[list[tuple[int, int]]] = []
    for m in WORD.finditer(text):
        start, end = m.start(), m.start() + len(m[0].rstrip(".-/(%"))
        if found and start - found[-1][-1][1] == 1 and text[start - 1] == " ":
            found[-1].append((start, end))
        else:
            found.append([(start, end)])
    return found


def span_features(span: str, words: int) -> np.ndarray:
    """What a whole span looks like, as zeros and ones."""
    digits = NOT_DIGITS.sub("", span)
    n, letters = len(digits), any(c.isalpha() for c in span)
    local, _, domain = span.partition("@")
    dotted = span.count(".") == 3 and not letters and all(p.isascii() and p.isdigit() for p in span.split("."))
    return np.array([
        1, letters, span.count("@") == 1, bool(local) and "." in domain.strip("."), dotted, dotted and low_parts(span),
        n < 7, 7 <= n < 10, 10 <= n <= 15, 14 <= n <= 19, n > 19, 14 <= n <= 19 and luhn(digits),
        span.startswith("+"), "(" in span or "-" in span, span.count("(") != span.count(")"), words == 1, words > 3,
    ], float)


@dataclass
class SpanField:
    """Weights of the features for each kind; a word outside all spans scores zero."""

    weights: np.ndarray

    def segments(self, text: str, run: list[tuple[int, int]]) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """First and last word, features and scores of every candidate span."""
        found = []
        for i in range(len(run)):
            for j in range(i, min(i + MOST_WORDS, len(run))):
                x = span_features(text[run[i][0] : run[j][1]], j - i + 1)
                found.append((i, j, x, self.weights @ x))
        return found

    def best(self, text: str, run: list[tuple[int, int]]) -> list[Span]:
        """The spans of the best division of a run."""
        score, back = np.zeros(len(run) + 1), [None] * (len(run) + 1)
        ending: dict[int, list] = {}
        for i, j, _, scores in self.segments(text, run):
            ending.setdefault(j, []).append((i, int(scores.argmax()), scores.max()))
        for j in range(len(run)):
            score[j + 1] = score[j]
            for i, kind, value in ending[j]:
                if score[i] + value > score[j + 1]:
                    score[j + 1], back[j + 1] = score[i] + value, (i, kind)
        found, at = [], len(run)
        while at:
            if back[at]:
                i, kind = back[at]
                found.append((run[i][0], kind, run[at - 1][1]))
                at = i
            else:
                at -= 1
        return found[::-1]

    def gradient(self, text: str, run: list[tuple[int, int]], truth: set[Span]) -> np.ndarray:
        """Slope of the log-likelihood of the true division, by sums over all divisions."""
        parts = self.segments(text, run)
        n = len(run)
        before, after = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        before[0] = after[n] = 0
        totals = {(i, j): np.logaddexp.reduce(s) for i, j, _, s in parts}
        for j in range(n):
            ways = [before[j], *(before[i] + totals[i, j] for i in range(max(0, j + 1 - MOST_WORDS), j + 1))]
            before[j + 1] = np.logaddexp.reduce(ways)
        for i in reversed(range(n)):
            after[i] = np.logaddexp.reduce([after[i + 1], *(totals[i, j] + after[j + 1] for j in range(i, min(i + MOST_WORDS, n)))])
        slope = np.zeros_like(self.weights)
        for i, j, x, scores in parts:
            slope -= np.exp(before[i] + scores + after[j + 1] - before[n])[:, None] * x
            for kind in range(len(KINDS)):
                if (run[i][0], kind, run[j][1]) in truth:
                    slope[kind] += x
        return slope


def train(docs: DataFrame, most_texts: int = 2000, most_runs: int = 3000, epochs: int = 6) -> SpanField:
    """A field learned from the spans that the rules find in up to ``most_texts`` texts, chosen by a hash of the id.

    Ordinary numbers and names with digits in the same texts are the counterexamples.
    """
    chosen = docs.where(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("doc_id", F.lit("spans")).alias("draw"))
    field, examples = SpanField(np.zeros((len(KINDS), FEATURES))), []
    field.weights[:, 0] = -2
    share = min(1.0, most_texts / max(1, chosen.count()))
    for row in chosen.where((F.pmod("draw", F.lit(1 << 30)) / float(1 << 30)) < share).orderBy("draw").toLocalIterator():
        truth = set(known_spans(row["text"]))
        examples += [(row["text"][r[0][0] : r[-1][1]], [(a - r[0][0], b - r[0][0]) for a, b in r],
                      {(a - r[0][0], k, b - r[0][0]) for a, k, b in truth}) for r in runs(row["text"]) if len(r) <= 50]
    squares = np.full_like(field.weights, 1e-6)
    for _ in range(epochs):
        for text, run, truth in examples[:most_runs]:
            slope = field.gradient(text, run, truth) - 1e-4 * field.weights
            squares += slope**2
            field.weights += 0.5 * slope / np.sqrt(squares)
    return field


def all_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Spans of the rules, and further ones of the field that don't overlap them."""
    known = known_spans(text)
    more, k = [], 0
    for run in runs(text):
        for span in field.best(text, run):
            while k < len(known) and known[k][2] <= span[0]:
                k += 1
            if not any(s[0] < span[2] and span[0] < s[2] for s in known[k : k + 2 * len(KINDS)]):
                more.append(span)
    return known, more


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """``doc_id`` and ``known``, ``more`` (spans as ``kind:start:end``) and a count of each kind, for every row.

    Ends are exclusive and positions count characters. A null or empty text has no spans.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bound_batches(spark)
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)

    @F.pandas_udf(f"{counts}, known string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            known, more = all_spans(text or "", field)
            kinds = [s[1] for s in known]
            rows.append((*(kinds.count(k) for k in range(len(KINDS))), listed(known), listed(known + more)))
        return pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in KINDS), "known", "spans"])

    return docs.select("doc_id", find("text").alias("_found")).select("doc_id", "_found.*")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's personal data: how much of each kind, and where it lies."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train(docs))
    return found.select("doc_id", *[f"n_{kind}" for kind in KINDS], F.sha2(F.col("known").cast("binary"), 256).alias("base_sha256"), "spans")

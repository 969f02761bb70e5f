"""Secrets in texts: known forms, and other strings that look random.

Long strings that hold digits or mixed case are put to three tests of
randomness over the alphabet of the encoding they seem to have: chi-squared for
even use of the alphabet, the number of runs above and below its middle, and the
correlation of neighbours. Strings that the tests call ordinary are dropped. The
share of random ones among those dropped is held down for each range of lengths
on its own, since short strings give the tests less to go by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthcast.llm.storage import read_table, stored, text_or_empty

ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
STRING = r"[A-Za-z0-9+/_-]{20,}"
#: Parts of a string that mixes the signs of both 64-letter alphabets, as a path with a key in it may.
PARTS = (r"[A-Za-z0-9+/]{20,}", r"[A-Za-z0-9_-]{20,}")
KINDS = ("assign", "access", "hex", "random")

DIGITS, CAPITALS, SMALL = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Encodings by the characters they use; the first that holds a whole string is taken.
ALPHABETS = {
    r"^[0-9a-f]+$": DIGITS + "abcdef",
    r"^[0-9A-F]+$": DIGITS + "ABCDEF",
    r"^[A-Z2-7]+$": CAPITALS + "234567",
    r"^[0-9a-z]+$": DIGITS + SMALL,
    r"^[0-9A-Za-z+/]+$": CAPITALS + SMALL + DIGITS + "+/",
    r"^[0-9A-Za-z_-]+$": CAPITALS + SMALL + DIGITS + "-_",
}
#: Largest share of random strings among those dropped as ordinary, and steps of the p-values' exponent.
FALSE_SHARE, STEPS, MOST_STEPS = 0.01, 4, 80

SPANS = "array<struct<start:int,stop:int,found:string>>"


def spans(text: Column, pattern: str, only: Column) -> Column:
    """Start, stop and text of all matches, left to right, where ``only`` holds; positions count characters.

    Splitting at the pattern gives what lies between the matches, and the lengths
    of both add up to the positions.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    )
    start = lambda acc, x: acc["at"] + F.length(x["gap"])
    stop = lambda acc, x: start(acc, x) + F.coalesce(F.length(x["found"]), F.lit(0))
    none = F.array().cast(SPANS)
    walked = F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda acc, x: F.struct(
            stop(acc, x).alias("at"),
            F.array_append(acc["spans"], F.struct(start(acc, x).alias("start"), stop(acc, x).alias("stop"), x["found"].alias("found"))).alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    return F.when(only, F.filter(walked, lambda s: s["found"].isNotNull())).otherwise(none)


def _in_one_alphabet(s: Column) -> Column:
    """The span itself, or its long parts that keep to one alphabet if the whole does not."""
    inside = F.transform(F.concat(*[spans(s["found"], part, F.lit(True)) for part in PARTS]), lambda p: F.struct(
        (s["start"] + p["start"]).alias("start"), (s["start"] + p["stop"]).alias("stop"), p["found"].alias("found"),
    ))
    return F.when(s["found"].rlike("[+/]") & s["found"].rlike("[_-]"), F.array_distinct(inside)).otherwise(F.array(s))


def tail(z: Column) -> Column:
    """Probability that a standard normal value lies above ``z``, by a logistic approximation."""
    z = F.least(F.greatest(z, F.lit(-6.0)), F.lit(12.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(string: Column) -> Column:
    """The p-value of the hypothesis that a string's characters are drawn evenly and independently."""
    alphabet = F.coalesce(*[F.when(string.rlike(form), F.lit(letters)) for form, letters in ALPHABETS.items()])
    base = F.struct(F.split(string, "").alias("letters"), F.length(string).cast("double").alias("n"),
                    alphabet.alias("alphabet"), F.length(alphabet).cast("double").alias("k"))
    coded = F.transform(F.array(base), lambda b: F.struct(
        F.transform(F.filter(b["letters"], lambda c: c != ""), lambda c: F.instr(b["alphabet"], c) - 1.0).alias("x"), b["n"].alias("n"), b["k"].alias("k"),
        F.transform(F.filter(F.split(b["alphabet"], ""), lambda c: c != ""), lambda c: (b["n"] - F.length(F.replace(string, c, F.lit("")))) ).alias("uses"),
    ))

    def tests(b: Column) -> Column:
        n, k, x = b["n"], b["k"], b["x"]
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, v: a + v)
        chi = total(F.transform(b["uses"], lambda u: u * u)) * k / n - n
        uneven = tail((chi - (k - 1)) / F.sqrt(2 * (k - 1)))
        middle = (k - 1) / 2
        after = F.slice(x, F.lit(2), F.greatest(F.size(x) - 1, F.lit(0)))
        high = total(F.transform(x, lambda v: F.when(v > middle, 1.0).otherwise(0.0)))
        pairs = F.arrays_zip(F.slice(x, F.lit(1), F.size(x) - 1).alias("a"), after.alias("b"))
        runs = 1 + total(F.transform(pairs, lambda p: F.when((p["a"] > middle) != (p["b"] > middle), 1.0).otherwise(0.0)))
        product = 2 * high * (n - high)
        spread = F.sqrt(product * (product - n) / (n * n * (n - 1)))
        few_runs = F.when(spread > 0, 2 * tail(F.abs(runs - product / n - 1) / spread)).otherwise(0.0)
        variance = (k * k - 1) / 12
        along = total(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle))) / variance / F.sqrt(n - 1)
        return F.least(F.lit(1.0), 3 * F.least(uneven, few_runs, 2 * tail(F.abs(along))))

    return F.transform(coded, tests)[0]


def _listed(found: Column) -> Column:
    """``kind:start:stop`` of each span, by start and then kind."""
    return F.array_join(
        F.transform(F.sort_array(found), lambda s: F.concat_ws(":", F.array(*map(F.lit, KINDS))[s["kind"]], s["start"], s["stop"])), ","
    )


def _of_kind(found: Column, kind: str) -> Column:
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["stop"].alias("stop")))


def ordinary_limits(candidates: DataFrame) -> dict[int, int]:
    """For each range of lengths, the step from which a string is called ordinary.

    The Benjamini-Hochberg rule over all candidates, on p-values rounded to steps:
    one row for each range and step, whatever the size of the corpus.
    """
    steps = candidates.groupBy("range", "step").agg(F.count(F.lit(1)).alias("n"))
    ranged = Window.partitionBy("range")
    summed = steps.select("range", "step", F.sum("n").over(ranged.orderBy(F.desc("step"))).alias("as_small"), F.sum("n").over(ranged).alias("all"))
    small = F.pow(F.lit(10.0), -F.col("step") / STEPS) <= FALSE_SHARE * F.col("as_small") / F.col("all")
    return {r["range"]: r["limit"] for r in summed.where(small).groupBy("range").agg(F.min("step").alias("limit")).collect()}


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``known`` and ``random``: arrays of spans (``start``, ``kind``, ``stop``) for every row of ``docs``.

    A null or empty text has none. Strings that overlap a known form are not listed again.
    """
    text = F.col("_text")
    found = docs.select("doc_id", text_or_empty().alias("_text")).select(
        "doc_id",
        F.filter(spans(text, ASSIGN, text.rlike(ASSIGN)), lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 6).alias("assign"),
        F.filter(spans(text, ACCESS, text.contains("AKIA")), lambda s: F.length(s["found"]) >= 20).alias("access"),
        spans(text, HEX, text.rlike(HEX)).alias("hex"),
        F.filter(
            F.flatten(F.transform(spans(text, STRING, text.rlike(STRING)), _in_one_alphabet)),
            lambda s: s["found"].rlike("[0-9]") | s["found"].rlike("[a-z][A-Z].*[a-z][A-Z]"),
        ).alias("strings"),
    )
    known = F.concat(*[_of_kind(F.col(kind), kind) for kind in KINDS[:3]])
    found = found.select("doc_id", known.alias("known"), "strings")
    free = F.filter("strings", lambda s: ~F.exists("known", lambda k: (k["start"] < s["stop"]) & (s["start"] < k["stop"])))
    step = lambda s: F.least(F.lit(MOST_STEPS), F.floor(-F.log10(F.greatest(randomness(s["found"]), F.lit(1e-30))) * STEPS)).cast("int")
    tested = F.transform(free, lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), F.floor(F.log2(F.length(s["found"]).cast("double"))).cast("int").alias("range"), step(s).alias("step"),
    ))
    tested = stored(found.select("doc_id", "known", tested.alias("strings")), "secret-strings")
    limits = ordinary_limits(tested.select(F.explode("strings").alias("s")).select("s.range", "s.step"))
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else F.lit(None).cast("map<int,int>")
    random = F.filter("strings", lambda s: s["step"] < F.coalesce(limit[s["range"]], F.lit(MOST_STEPS + 1)))
    # Parts in the two alphabets can lie in each other; the longer one is listed.
    within = lambda s, o: (o["start"] <= s["start"]) & (s["stop"] <= o["stop"]) & (o["stop"] - o["start"] > s["stop"] - s["start"])
    found = tested.select("doc_id", "known", random.alias("random"))
    outer = F.filter("random", lambda s: ~F.exists("random", lambda o: within(s, o)))
    return found.select("doc_id", "known", _of_kind(outer, "random").alias("random"))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: how many of each known form, and where all of them lie."""
    found = find_secrets(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(_listed(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("known", "random")).alias("spans"),
    )

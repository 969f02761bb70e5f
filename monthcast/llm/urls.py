"""URL rules with redirect equivalence.

Pages that redirect to each other, name each other as canonical, or differ only
in how their address is written are aliases. A rule that matches one of them
decides for those that no rule matches; an allow rule weighs more than a block.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.components import connected_components
from monthcast.llm.storage import read_table, stored

#: Host and path that a rule covers (with all subdomains), and what it says.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)([^#]*)"
#: For each kind of link: its tags, what marks them and where they hold the target. Attributes come in any order.
LINKS = {
    "canonical": (
        r"(?i)<link\b[^>]*>",
        r"""(?i)[\s"']rel\s*=\s*("[^"]*\bcanonical\b|'[^']*\bcanonical\b|canonical(?=[\s/>]))""",
        r"""(?i)[\s"']href\s*=\s*["']?\s*([^"'\s>]+)""",
    ),
    "refresh": (
        r"(?i)<meta\b[^>]*>",
        r"""(?i)[\s"']http-equiv\s*=\s*["']?\s*refresh\b""",
        r"""(?i)\burl\s*=\s*["']?\s*([^"'\s>]+)""",
    ),
}


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, group), F.lit(""))


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    return _part(url, 2)


def plain_address(url: Column) -> Column:
    """An address without scheme, ``www.`` or ``m.``, tracking parameters, fragment and file ending; null if it has no host."""
    query = F.regexp_replace(F.regexp_replace(_part(url, 3), r"(?<=[?&])(utm_\w+|ref)=[^&]*&?", ""), r"[?&]$", "")
    written = F.concat(
        F.regexp_replace(host(url), r"^(www|m)\.(?=[^.]+\.)", ""), F.regexp_replace(path(url), r"(/|\.html?|/index\.html?)$", ""), query
    )
    return F.when(host(url) != "", written)


def matching_rule(host_: Column, path_: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits.append(F.when(((host_ == name) | host_.endswith("." + name)) & path_.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _without_dots(path_: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""
    step = lambda taken, x: (
        F.when(x == "..", F.slice(taken, F.lit(1), F.greatest(F.size(taken) - 1, F.lit(1)))).when(x == ".", taken).otherwise(F.array_append(taken, x))
    )
    return F.array_join(F.aggregate(F.split(path_, "/"), F.array().cast("array<string>"), step), "/")


def resolved(target: Column, url: Column) -> Column:
    """The full address of a link's target on the page ``url``."""
    site = F.concat(F.lit("x://"), host(url))
    folder = F.concat(F.lit("/"), F.regexp_replace(path(url), r"^/|[^/]*$", ""))
    named = F.regexp_extract(target, r"^[^?#]*", 0)
    rest = F.substring(target, F.length(named) + 1, F.length(target))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.lit("x:"), target))
        .when(target.startswith("#"), url)
        .when(target.startswith("?"), F.concat(site, path(url), target))
        .when(target.startswith("/"), F.concat(site, _without_dots(named), rest))
        .otherwise(F.concat(site, _without_dots(F.concat(folder, named)), rest))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """Plain addresses ``a`` of pages and ``b`` of the pages they redirect to or name as canonical, and the latter's ``target`` in full."""
    targets = []
    for word, (tag, mark, value) in LINKS.items():
        tags = F.filter(F.regexp_extract_all("html", F.lit(tag), F.lit(0)), lambda t: t.rlike(mark) & t.rlike(value))
        targets.append(F.when(F.lower("html").contains(word), F.regexp_extract(F.get(tags, F.lit(0)), value, 1)))
    linked = pages.select("url", F.explode(F.array(*targets)).alias("target")).where("target != ''")
    linked = linked.select("url", resolved(F.col("target"), F.col("url")).alias("target"))
    return linked.select(plain_address(F.col("url")).alias("a"), plain_address(F.col("target")).alias("b"), "target").where("a != b")


def judge_pages(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are left out. A rule
    for any address of a group of aliases decides for all pages of the group that no
    rule fits, also if that address is only a link's target. A url that is null or has no
    ``://`` has an empty host and path, no alias and the verdict ``allow``, as have
    all pages that neither a rule nor an alias decides.
    """
    judged = stored(
        pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), plain_address(F.col("url")).alias("address"))
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)),
        "url-pages",
    )
    says = reduce(lambda c, r: c.when(F.col("rule") == r, F.lit(rules[r])), rules, F.when(F.lit(False), F.lit("")))
    links = stored(alias_links(pages), "url-links")
    groups = stored(connected_components(links).withColumnRenamed("node", "address"), "url-groups")
    placed = stored(
        judged.join(groups.hint("merge"), "address", "left")
        .select("page_id", "host", "path", "rule", says.alias("said"), F.coalesce("component", "address").alias("aliases")),
        "url-aliases",
    )
    named = links.select(F.col("b").alias("address"), matching_rule(host(F.col("target")), path(F.col("target")), rules).alias("rule"))
    named = named.where("rule is not null").select("address", says.alias("said")).distinct().join(groups.hint("merge"), "address")
    spoken = placed.select("aliases", "said").union(named.select("component", "said"))
    # Of the two words, the lower one is "allow".
    decided = spoken.where("said is not null").groupBy("aliases").agg(F.min("said").alias("passed_on"))
    return placed.join(stored(decided, "url-decided").hint("merge"), "aliases", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("said", "passed_on", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host and path, the rule that fits it and whether it may be used."""
    return judge_pages(read_table(spark, root, "pages"))

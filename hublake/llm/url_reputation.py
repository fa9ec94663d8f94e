"""URL filter: explicit rules first, then the reputation of the page's host.

The reputation is an empirical-Bayes estimate of the share of bad pages. Counts
of labelled pages are shrunk towards the registered domain's share, that one
towards its suffix's, and that towards the share of all labelled pages. A host is
blocked only if the lower bound of its posterior is above the limit, so a few bad
pages on a small host don't condemn it.

Column expressions, aggregates and joins only. Counts are reduced per host before
they are shuffled.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labels that registries of countries put before their own, as in co.uk, gov.uk or com.sg.
COUNTRY_SECTORS = ("ac", "co", "com", "edu", "go", "gob", "gouv", "gov", "govt", "mil", "ne", "net",
                   "nom", "or", "org", "sch")


@dataclass(frozen=True)
class Rule:
    """``verdict`` for pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def _first_fitting(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of name and verdict, or null."""
    chosen = None
    for rule in sorted(rules, key=lambda r: (-len(r.name), r.name)):
        fits = (((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path))
        value = F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(fits, value) if chosen is None else chosen.when(fits, value)
    return chosen if chosen is not None else F.lit(None).cast("struct<name:string,verdict:string>")


def with_domain(hosts: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """``hosts`` (distinct ``host``) with the registered ``domain`` of each and the ``suffix`` under it.

    ``suffixes`` lists public suffixes in a column ``suffix``; the longest that ends a
    host counts, and the last label where none does. Without the table, a suffix is the
    last label, or the last two if they are a sector of a country, like ``gov.uk``.
    """
    if suffixes is None:
        sector = F.substring_index("host", ".", -2).rlike(rf"^({'|'.join(COUNTRY_SECTORS)})\.[a-z]{{2}}$")
        found = hosts.withColumn("_labels", F.when(sector, 2).otherwise(1))
    else:
        known = (suffixes.select(F.lower("suffix").alias("_end")).filter("_end <> ''").distinct()
                 .withColumn("_labels", F.size(F.split("_end", r"\."))))
        deepest = known.agg(F.max("_labels")).first()[0] or 1
        ends = F.array_distinct(F.array(*[F.substring_index("host", ".", -k) for k in range(1, deepest + 1)]))
        longest = (hosts.select("host", F.explode(ends).alias("_end")).join(known, "_end")
                   .groupBy("host").agg(F.max("_labels").alias("_labels")))
        found = hosts.join(longest, "host", "left").fillna(1, ["_labels"])
    return (found.withColumn("domain", F.expr("substring_index(host, '.', -_labels - 1)"))
            .withColumn("suffix", F.expr("substring_index(host, '.', -_labels)")).drop("_labels"))


def host_reputation(hosts: DataFrame, outcomes: DataFrame, z: float = 2.0,
                    suffixes: DataFrame | None = None) -> DataFrame:
    """One row per host of ``hosts`` and ``outcomes``: posterior share of bad pages and its lower bound.

    ``hosts`` has a column ``host``; ``outcomes`` has ``host`` and ``bad`` (0 or
    1), one row per labelled page. Both may repeat hosts. Without any outcome, the
    share is one half with the weakest prior, so no host is condemned. Null
    outcomes don't count. ``z`` is the number of standard deviations of the bound.
    ``suffixes`` are the public suffixes, as in ``with_domain``.
    """
    seen = hosts.select("host", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("bad"))
    judged = outcomes.filter("bad is not null").select(
        "host", F.lit(1).cast("long").alias("n"), F.col("bad").cast("long").alias("bad"))
    counts = seen.unionByName(judged).groupBy("host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    counts = with_domain(counts, suffixes)

    # The prior's weight, by the method of moments over hosts: one row of sums.
    total = counts.filter("n > 0").agg(
        F.count("*").alias("hosts"), F.sum("n").alias("n"), F.sum("bad").alias("bad"),
        F.sum(F.col("n") * F.col("n")).alias("n2"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("b2")).first()
    n, bad = total["n"] or 0, total["bad"] or 0
    mean = (bad + 0.5) / (n + 1.0)
    weight = _prior_weight(total["hosts"], n, bad, total["n2"] or 0, total["b2"] or 0.0)

    def shrunk(above: Column, name: str) -> Column:
        return (F.col(f"{name}_bad") + weight * above) / (F.col(f"{name}_n") + weight)

    suffixes = counts.groupBy("suffix").agg(F.sum("n").alias("s_n"), F.sum("bad").alias("s_bad"))
    domains = counts.groupBy("domain", "suffix").agg(F.sum("n").alias("d_n"), F.sum("bad").alias("d_bad"))
    domains = (domains.join(suffixes, "suffix")
               .select("domain", shrunk(shrunk(F.lit(mean), "s"), "d").alias("prior")))
    size = F.col("n") + weight
    share = (F.col("bad") + weight * F.col("prior")) / size
    return (counts.join(domains, "domain").withColumn("share", share)
            .select("host", "share", (F.col("share") - z * F.sqrt(
                F.col("share") * (1 - F.col("share")) / (size + 1))).alias("bound")))


def _prior_weight(hosts: int, n: int, bad: int, n2: int, b2: float) -> float:
    """Labelled pages that the prior counts for: between 2 and 1000."""
    if hosts < 2 or bad in (0, n):
        return 2.0
    mean = bad / n
    between = (b2 - n * mean * mean - (hosts - 1) * mean * (1 - mean)) / max(n - n2 / n, 1e-9)
    return min(1000.0, max(2.0, mean * (1 - mean) / max(between, 1e-9) - 1))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule],
               max_bad_share: float = 0.5, suffixes: DataFrame | None = None) -> DataFrame:
    """Verdict ``allow`` or ``block`` for every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (name of the fitting rule or null) and
    verdict. ``outcomes`` holds labelled pages as (url, bad). A null URL, or one
    without ``://``, has an empty host, which is judged like any other. Repeated
    rows stay, judged alike. ``suffixes`` are the public suffixes, as in ``with_domain``.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    labelled = outcomes.select(host_and_path(F.col("url"))[0].alias("host"), "bad")
    blocked = (host_reputation(split.select("host"), labelled, suffixes=suffixes)
               .filter(F.col("bound") > max_bad_share)
               .select("host", F.lit("block").alias("reputation")))
    fitted = split.withColumn("fit", _first_fitting(F.col("host"), F.col("path"), rules))
    return (fitted.join(blocked, "host", "left")
            .select("page_id", "host", "path", F.col("fit.name").alias("rule"),
                    F.coalesce("fit.verdict", "reputation", F.lit("allow")).alias("verdict")))

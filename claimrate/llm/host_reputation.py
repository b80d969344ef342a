"""Judge web pages by their host's record: explicit rules first, then shrunken shares of bad pages.

A host with few judged pages says little by itself. Its share of bad pages is
drawn towards that of its registered domain, the domain's towards that of its
suffix, and the suffix's towards that of all pages. How strongly follows from
how much the shares at that level really differ. A page is blocked when even a
cautious lower bound of its host's share is high.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrate.llm.shared import spread_join
from claimrate.sources.storage import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host and its subdomains where the path starts as given, such as ``example.net/en/``."""

    verdict: str
    site: str

    def fits(self, host: F.Column, path: F.Column) -> F.Column:
        name, slash, rest = self.site.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


@dataclass(frozen=True)
class Threshold:
    """Block when the share of bad pages exceeds ``share`` by ``deviations`` posterior standard deviations."""

    share: float = 0.5
    deviations: float = 1.645


def host_and_path(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (ASCII capitals lower-cased) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, SMALL)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def rule_for(rules: list[Rule], host: F.Column, path: F.Column) -> tuple[F.Column, F.Column]:
    """The longest rule that fits and its verdict, null without one."""
    site = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        fits = rule.fits(host, path)
        site = F.when(fits, rule.site).otherwise(site)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return site, verdict


def _strength(groups: DataFrame) -> float:
    """Prior weight, in pages, at which groups' shares vary as they do: the method of moments for a beta-binomial."""
    p = F.sum("bad") / F.sum("n")
    row = groups.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("nn"), p.alias("p"), F.count("*").alias("k"),
                     F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("bb")).first()
    if not row["n"] or row["k"] < 2 or row["p"] in (0.0, 1.0):
        return 10.0
    between = row["bb"] - row["n"] * row["p"] ** 2
    within = row["p"] * (1 - row["p"])
    spread = (between - (row["k"] - 1) * within) / (row["n"] - row["nn"] / row["n"] or 1.0)
    return min(1000.0, max(1.0, within / spread - 1)) if spread > 0 else 1000.0


def host_shares(judged: DataFrame) -> DataFrame:
    """Posterior share of bad pages of every host: host, share, weight (pages and prior).

    ``judged`` has a row per page: host and bad (0, 1, or null if unknown).
    Hosts without a judged page take over their domain's share.
    """
    hosts = stored(
        judged.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("domain", F.substring_index("host", ".", -2))
        .withColumn("suffix", F.substring_index("host", ".", -1))
    )

    def total(level: str) -> DataFrame:
        return hosts.groupBy(level).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    all_pages = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = ((all_pages["bad"] or 0) + 0.5) / ((all_pages["n"] or 0) + 1)
    prior, shares = F.lit(overall), None
    for level, above in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        groups = total(level) if level != "host" else hosts.select("host", "domain", "n", "bad")
        strength = _strength(groups.where("n > 0"))
        if level == "domain":
            groups = groups.withColumn("suffix", F.substring_index("domain", ".", -1))
        if above:
            groups, prior = groups.join(shares.toDF(above, "prior", "_w"), above, "left"), F.col("prior")
        weight = F.col("n") + strength
        shares = groups.select(level, ((F.col("bad") + strength * prior) / weight).alias("share"), weight.alias("weight"))
    return shares


def judge_pages(
    pages: DataFrame, outcomes: DataFrame, rules: list[Rule], threshold: Threshold = Threshold(),
    page_id: str = "page_id", url: str = "url",
) -> DataFrame:
    """Allow or block every page by its URL.

    ``outcomes`` has page_id and bad (1 bad, 0 good) for the pages someone has
    judged; null outcomes count as not judged, and a page judged twice counts
    once, as bad if either says so. Returns one row per page: page_id, host,
    path, rule (the longest that fits, else null), verdict, bad_share and
    bad_share_bound. A null URL has an empty host, which has a record like any
    other. Without any outcome the overall share is one half and nothing is
    blocked but by a rule. Other columns are ignored.
    """
    host, path = host_and_path(F.col(url).cast("string"))
    rows = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    known = outcomes.groupBy("page_id").agg(F.max(F.col("bad").cast("int")).alias("bad"))
    shares = host_shares(rows.join(known, "page_id", "left").select("host", "bad"))
    site, verdict = rule_for(rules, F.col("host"), F.col("path"))
    share, weight = F.col("share"), F.col("weight")
    bound = share - threshold.deviations * F.sqrt(share * (1 - share) / (weight + 1))
    judged = spread_join(rows, shares, "host", "page_id").withColumn("bad_share_bound", bound)
    own = F.when(F.col("bad_share_bound") > threshold.share, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", site.alias("rule"), F.coalesce(verdict, own).alias("verdict"),
        share.alias("bad_share"), "bad_share_bound",
    )

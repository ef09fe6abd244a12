"""Judge pages by the reputation of their hosts.

Labelled pages say how often a host's pages are good, but most hosts have few of
them. Each host's share is therefore drawn toward its registered domain's, each
domain's toward its suffix's, and each suffix's toward the share of all pages, by
beta-binomial posteriors. How strongly is estimated from the data: the more the
groups under one parent differ from each other, the less they are drawn to it. A host is blocked
when even the upper bound of its posterior is below a threshold, so a host of
which little is known is not blocked. Explicit rules come first.

Everything is Spark SQL expressions; the driver sees three sums per level.
A suffix is the last label of a host, or the last two where a country's domain
has general ones below it, as in ``co.uk``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlens.operators.joins import join_hot_keys
from commitlens.session import require_checkpoint_root


@dataclass(frozen=True)
class Settings:
    """``deviations``: width of the bound in standard deviations; ``least_share``: hosts whose upper bound is
    below it are blocked; ``general_labels``: labels that make a suffix together with a country's."""

    deviations: float = 2.0
    least_share: float = 0.5
    general_labels: tuple[str, ...] = ("ac", "co", "com", "edu", "gob", "gov", "go", "mil", "ne", "net", "or", "org")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    part = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.coalesce(F.translate(F.regexp_extract(url, part, 1), capitals, capitals.lower()), F.lit("")),
            F.coalesce(F.regexp_extract(url, part, 2), F.lit("")))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]], give: int) -> Column:
    """The verdict (``give`` 0) or text (``give`` 1) of the longest rule that fits, else null.

    A rule is (verdict, host and path), such as ("block", "example.com/de/"): it fits its host and all
    subdomains where the path starts with the rule's. Of rules of equal length the first given wins.
    """
    found = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: len(r[1]), reverse=True):
        name, slash, rest = rule[1].partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found.insert(len(found) - 1, F.when(fits, F.lit(rule[give])))
    return F.coalesce(*found)


def _strength(groups: DataFrame, parent: str | None) -> float:
    """Pages' worth of evidence that a group's parent counts for, by the method of moments.

    Groups are compared with others of the same parent only, so differences between parents don't count.
    """
    share = F.col("good") / F.col("n")
    families = groups.where("n > 0").groupBy(*([parent] if parent else [])).agg(
        F.count("*").alias("others"), F.sum("n").alias("n"), F.sum("good").alias("good"),
        F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("good") * share).alias("spread"))
    noise, others = share * (1 - share), F.col("others") - 1
    spread, chance, room = families.agg(
        F.sum(F.col("spread") - F.col("good") * share), F.sum(noise * others),
        F.sum(noise * (F.col("n") - F.col("squares") / F.col("n") - others))).first()
    if not room or room <= 0:
        return 10.0
    return min(max(1 / max((spread - chance) / room, 1e-6) - 1, 0.5), 1000.0)


def host_posteriors(hosts: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Add ``share`` and ``upper`` (posterior mean and bound) to ``hosts(host, n, good)``, one row per host.

    ``n`` labelled pages, ``good`` of them good; both may be 0. Without any labelled page all shares are 1.
    """
    labels = F.split("host", r"\.")
    wide = (F.size(labels) > 2) & (F.length(F.get(labels, F.size(labels) - 1)) == 2) & (
        F.get(labels, F.size(labels) - 2).isin(*settings.general_labels))
    width = F.when(wide, 2).otherwise(1)

    def last(k: Column) -> Column:
        k = F.least(k, F.size(labels))
        return F.concat_ws(".", F.slice(labels, F.size(labels) - k + 1, k))

    hosts = hosts.withColumns({"suffix": last(width), "domain": last(width + 1)})
    total, good = hosts.agg(F.sum("n"), F.sum("good")).first()
    if not total:
        return hosts.drop("suffix", "domain").withColumns({"share": F.lit(1.0), "upper": F.lit(1.0)})
    mean = good / total
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good"), F.count("*").alias("members")]
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    strengths = [_strength(suffixes, None), _strength(domains, "suffix"), _strength(hosts, "domain")]

    def drawn(prior: Column, strength: float) -> Column:
        return (F.col("good") + prior * strength) / (F.col("n") + strength)

    suffixes = suffixes.select("suffix", "members", drawn(F.lit(mean), strengths[0]).alias("of_suffix"))
    domains = join_hot_keys(domains, suffixes, ["suffix"], "members", spread="domain").select(
        "domain", "members", drawn(F.col("of_suffix"), strengths[1]).alias("of_domain"))
    share = drawn(F.col("of_domain"), strengths[2])
    width = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + strengths[2] + 1))
    return (join_hot_keys(hosts, domains, ["domain"], "members", spread="host").withColumn("share", share)
            .withColumn("upper", F.least(F.lit(1.0), F.col("share") + settings.deviations * width))
            .drop("suffix", "domain", "of_domain"))


def has_article(html: Column, least_share: float = 0.4) -> Column:
    """Whether paragraphs make up enough of a page; null for a null page. A label for pages without a reader's.

    A script, style, menu or footer that is never closed takes the rest of the page.
    """
    text = F.regexp_replace(F.regexp_replace(html, r"(?s)<(script|style|nav|footer)\b.*?(?:</\1>|\z)", ""), r"<[^<>]*>", "")
    return F.length(text) >= least_share * F.length(html)


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], settings: Settings = Settings()) -> DataFrame:
    """Verdict on every row of ``pages(page_id, url, good)``; ``good`` (boolean) is null where a page has no label.

    Returns ``page_id, host, path, rule, verdict`` (allow or block), the host's posterior ``share`` and ``upper``
    bound. A URL that is null or has no ``://`` has an empty host; such pages are judged together as one host.
    Repeated rows count and are reported one by one. Labels are read once: the counts per host are checkpointed.
    """
    require_checkpoint_root(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), F.col("good").cast("int").alias("good"))
    counts = parsed.groupBy("host").agg(F.count("*").alias("pages"), F.count("good").alias("n"),
                                        F.coalesce(F.sum("good"), F.lit(0)).alias("good")).checkpoint()
    judged = host_posteriors(counts, settings).select("host", "pages", "share", "upper")
    joined = join_hot_keys(parsed.select("page_id", "host", "path"), judged, ["host"], "pages", spread="page_id")
    by_host = F.when(F.col("upper") < settings.least_share, "block").otherwise("allow")
    return joined.select("page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules, 1).alias("rule"),
                         F.coalesce(matching_rule(F.col("host"), F.col("path"), rules, 0), by_host).alias("verdict"),
                         "share", "upper")

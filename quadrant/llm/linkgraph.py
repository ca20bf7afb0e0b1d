"""Judges web pages by URL rules and, where no rule fits, by their host's place
in the link graph.

Trust flows along links from hosts that an allow rule covers; distrust flows
against them from hosts that a block rule covers, because linking to a bad
host is a choice of the linking one.  Both are personalised PageRanks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrant.llm.columns import ascii_lower
from quadrant.runtime import ensure_checkpoint_dir

#: Links that one task passes scores along.  A small graph takes many rounds, in
#: which empty partitions would cost more than the links.
LINKS_PER_TASK = 200_000

#: Hosts in the absolute addresses of a page's attributes.
LINKED_HOST = r"""(?i)\s(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""

_REST = r"^([^/?#]*)([^?#]*)"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in
    lower case; empty for null and without ``://``."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), _REST, 1))


def url_path(url: Column) -> Column:
    """The part from the host up to ``?`` or ``#``; may be empty."""
    return F.regexp_extract(_after_scheme(url), _REST, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``.

    ``rules`` is a short list of (verdict, host and path), for example
    ``("block", "example.com/de/")``.  A rule covers its host with all
    subdomains, and the paths that begin with its path.
    """
    def case(verdict: str, rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        return F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")))

    return F.coalesce(*[case(*r) for r in sorted(rules, key=lambda r: (-len(r[1]), r))])


def host_links(pages: DataFrame, host: str, html: str) -> DataFrame:
    """Distinct links between hosts: those in the pages' markup and, both ways,
    those between a subdomain and the host above it (which runs it)."""
    linked = pages.select(F.col(host).alias("source"),
                          F.explode(F.regexp_extract_all(F.col(html), F.lit(LINKED_HOST), F.lit(1))).alias("target"))
    above = (pages.select(F.col(host).alias("source")).distinct()
             .withColumn("target", F.regexp_extract("source", r"^[^.]+\.([^.]+\..+)$", 1)))
    below = above.select(F.col("target").alias("source"), F.col("source").alias("target"))
    return (linked.withColumn("target", ascii_lower(F.col("target"))).union(above).union(below)
            .where((F.col("source") != "") & (F.col("target") != "") & (F.col("source") != F.col("target"))).distinct())


def propagate(links: DataFrame, seeds: DataFrame, *, damping: float = 0.85, settled: float = 1e-6,
              keep_every: int = 5) -> DataFrame:
    """Trust and distrust of every host that a seed reaches.

    ``links``: source, target.  ``seeds``: kind (``trust`` or ``distrust``),
    host, score.  Returns host, trust, distrust.  Each kind adds up to 1 at
    most; rounds go on until all further ones would add less than ``settled``.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def flow(kind: str, source: str, target: str) -> DataFrame:
        degree = links.groupBy(source).agg((damping / F.count("*")).alias("share"))
        return links.join(degree, source).select(F.lit(kind).alias("kind"), F.col(source).alias("host"),
                                                 F.col(target).alias("to"), "share")

    edges = flow("trust", "source", "target").union(flow("distrust", "target", "source")).checkpoint()
    tasks = 1 + edges.count() // LINKS_PER_TASK
    edges = edges.coalesce(tasks)
    total = seeds.groupBy("kind").agg(F.sum("score").alias("total"))
    start = seeds.join(F.broadcast(total), "kind").select("kind", "host", (F.col("score") / F.col("total")).alias("score")).coalesce(tasks).checkpoint()
    ranks = base = start.withColumn("score", F.col("score") * (1 - damping))
    # Scores only grow, so their sum shows every change; what is to come shrinks by the damping.
    before, now, rest = -1.0, 0.0, damping ** keep_every / (1 - damping ** keep_every)
    while (now - before) * rest >= settled:
        for _ in range(keep_every):
            passed = ranks.join(edges, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * F.col("share")).alias("score"))
            ranks = passed.union(base).groupBy("kind", "host").agg(F.sum("score").alias("score")).coalesce(tasks)
        ranks = ranks.checkpoint()
        before, now = now, ranks.agg(F.sum("score")).first()[0] or 0.0
    side = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return ranks.groupBy("host").agg(side("trust"), side("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], *, page_id: str = "page_id", url: str = "url",
               html: str = "html", tolerance: float = 1.0, **options) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``,
    ``verdict``, and the host's ``trust`` and ``distrust``.

    A fitting rule decides.  Else a page is blocked if its host's distrust
    exceeds ``tolerance`` times its trust.  Hosts out of reach of every seed
    have neither, and are allowed, as are urls without a host.
    """
    parts = pages.select(F.col(page_id), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), F.col(html).alias("html"))
    judged = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    kind = F.when(F.col("fit.verdict") == "allow", "trust").otherwise("distrust").alias("kind")
    # Allowed parts speak for their host; only a rule for all paths speaks against one.
    speaks = (F.col("fit.verdict") == "allow") | F.col("fit.rule").rlike("^[^/]*/?$")
    seeds = judged.where((F.col("host") != "") & speaks).groupBy(kind, "host").agg(F.count("*").cast("double").alias("score"))
    scores = propagate(host_links(parts, "host", "html"), seeds, **options)
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    return (judged.drop("html").join(scores, "host", "left")
            .select(page_id, "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", F.when(distrust > tolerance * trust, "block").otherwise("allow")).alias("verdict"),
                    trust.alias("trust"), distrust.alias("distrust")))

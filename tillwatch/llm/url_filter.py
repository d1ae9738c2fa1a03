"""Filter URLs with allow/block rules, falling back to host scores from the link graph.

Hosts with pages allowed by the rules are trusted seeds, and hosts with blocked pages are distrusted seeds. Trust
propagates along links, since good sites rarely link to bad ones (TrustRank; Gyöngyi et al., 2004). Distrust
propagates in reverse, to the sites that link to bad ones (Anti-TrustRank; Krishnan and Raj, 2006).
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from tillwatch.llm.corpus import materialize
from tillwatch.operators.joins import lookup_join

DAMPING = 0.85
TOLERANCE = 1e-3
DISTRUST_THRESHOLD = 0.5

_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(coalesce(regexp_extract(url, r"://([^/?#]*)", 1), lit("")))


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), lit(""))


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct ``(source, target)`` edges of the host link graph, excluding self-links."""
    targets = array_distinct(
        regexp_extract_all(col("html").cast("string"), lit(_LINK_HOST_PATTERN), 1)
    )
    return (
        pages.select(
            extract_host(col("url")).alias("source"),
            explode_outer(targets).alias("target"),
        )
        .withColumn("target", _ascii_lower(col("target")))
        .filter((col("source") != "") & (col("source") != col("target")))
        .distinct()
    )


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest ``rule`` matching each row's ``host`` and ``path``, and that rule's verdict as ``ruled``.

    A ``(verdict, host, path)`` rule matches its host and all subdomains if its path is a prefix of the URL's path.
    Ties are broken by the longer host, then in favour of ``block``.
    """
    path = coalesce("path", lit(""))
    rule_name = concat(_ascii_lower(col("host")), path)
    rule_struct = struct(
        length(rule_name),
        length("host"),
        "verdict",
        rule_name.alias("rule"),
        path.alias("path"),
    )
    rules_by_domain = rules.select(
        _ascii_lower(col("host")).alias("domain"), rule_struct.alias("entry")
    ).distinct()

    # A domain suffix with more labels than any rule's host cannot match, which bounds the exploded rows per host.
    max_labels = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    suffixes = [
        substring_index("host", ".", -n_labels)
        for n_labels in range(1, max(max_labels, 1) + 1)
    ]
    domains = (
        urls.select("host")
        .distinct()
        .withColumn("domain", explode(array_distinct(array(*suffixes))))
    )
    rules_by_host = (
        lookup_join(domains, rules_by_domain, ["domain"])
        .groupBy("host")
        .agg(collect_list("entry").alias("entries"))
    )
    best_match = array_max(
        F.filter("entries", lambda rule: col("path").startswith(rule["path"]))
    )
    with_rules = lookup_join(urls, rules_by_host, ["host"], "left")
    return with_rules.select(
        *urls.columns,
        best_match["rule"].alias("rule"),
        best_match["verdict"].alias("ruled"),
    )


def propagate(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute personalised PageRank per ``host``, propagating ``trust`` along ``links`` and ``distrust`` in reverse.

    Scores use the scale of the ``seeds`` instead of summing to 1, so thresholds are independent of graph size.
    Each iteration advances both walks in one join, until each walk's residual mass is at most ``tolerance`` times
    its seed mass.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be in [0, 1) and tolerance above 0")

    def build_edge(kind: str, src_col: str, dst_col: str) -> Column:
        return struct(
            lit(kind).alias("kind"),
            col(src_col).alias("host"),
            col(dst_col).alias("next"),
        )

    def sum_mass_by_kind(frontier: DataFrame) -> dict[str, float]:
        return dict(frontier.groupBy("kind").agg(F.sum("mass")).collect())

    node_keys = ["kind", "host"]
    edge_pair = array(
        build_edge("trust", "source", "target"),
        build_edge("distrust", "target", "source"),
    )
    edges = materialize(links).select(inline(edge_pair))
    out_degrees = materialize(edges.groupBy(*node_keys).agg(count("*").alias("degree")))
    frontiers = [
        materialize(
            seeds.unpivot("host", ["trust", "distrust"], "kind", "mass").filter(
                col("mass") > 0
            )
        )
    ]
    residual_mass = seed_mass = sum_mass_by_kind(frontiers[0])
    while any(
        mass > tolerance * seed_mass[kind] for kind, mass in residual_mass.items()
    ):
        contributions = (
            frontiers[-1]
            .join(out_degrees, node_keys)
            .select(*node_keys, (damping * col("mass") / col("degree")).alias("mass"))
        )
        by_destination = lookup_join(edges, contributions, node_keys).groupBy(
            "kind", col("next").alias("host")
        )
        frontiers.append(materialize(by_destination.agg(F.sum("mass").alias("mass"))))
        residual_mass = sum_mass_by_kind(frontiers[-1])
    by_host = reduce(lambda acc, df: acc.unionByName(df), frontiers).groupBy("host")
    return by_host.pivot("kind", ["trust", "distrust"]).sum("mass").fillna(0)


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    threshold: float = DISTRUST_THRESHOLD,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return each page's ``verdict`` (``allow`` or ``block``), matching ``rule`` and host scores.

    A matching rule takes precedence (see :func:`apply_rules`). An unmatched page is blocked if its host's distrust
    exceeds its trust by more than ``threshold``. Each host is seeded with the fractions of its pages that the rules
    allow and block, so a fully blocked host has a seed distrust of 1.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed, as is a host unreachable from any
    seed. Null HTML has no links. Duplicate pages each produce a row, but duplicate links count once.
    """
    url = col("url").cast("string")
    rule_verdicts = materialize(
        apply_rules(
            pages.select(
                "page_id",
                extract_host(url).alias("host"),
                extract_path(url).alias("path"),
            ),
            rules,
        )
    )
    seed_fractions = [
        (count_if(col("ruled") == verdict) / count("*")).alias(kind)
        for kind, verdict in (("trust", "allow"), ("distrust", "block"))
    ]
    scores = propagate(
        extract_host_links(pages),
        rule_verdicts.groupBy("host").agg(*seed_fractions),
        damping,
        tolerance,
    )
    fallback_verdict = when(
        col("distrust") - col("trust") > threshold, "block"
    ).otherwise("allow")
    return (
        lookup_join(rule_verdicts, scores, ["host"], "left")
        .fillna(0, ["trust", "distrust"])
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            coalesce("ruled", fallback_verdict).alias("verdict"),
            "trust",
            "distrust",
        )
    )

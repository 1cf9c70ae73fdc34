"""Allow or block pages against a list of canonical URLs, using only Spark SQL.

A rule is a host and a path prefix. It matches URLs on that host or its subdomains whose path starts with the prefix.
Each URL is exploded into the few candidate rules that could match it. A blocked Bloom filter built from the rules
discards nearly all candidates before the shuffle, and an exact hash join removes the false positives. The best matches
are materialised and joined back to the pages, so Spark knows their size and can broadcast them if they are small or
split the skewed partition of a frequent URL.

The longest rule takes precedence; ties go to the longer host, then to the blocking rule. A null URL, or one without
``://``, has an empty host and path and matches no rule. Rules with a null field or an empty host are ignored.
Every input row produces one output row, even if it is a duplicate or its id is null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorpulse.cluster import Limits, store
from doorpulse.llm.bloom import BlockedBloomFilter
from doorpulse.operators.spread.joins import skew_aware_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULE_OVERHEAD_BYTES = 64


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased."""
    return _lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, unlisted: str = ALLOW, bits_per_key: int = 16
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each page.

    Unmatched pages get a null ``rule`` and the ``unlisted`` verdict. ``rules`` has ``host``, ``path`` and ``verdict``
    columns. A rule's path must start with ``/`` or be empty, which matches any path.
    """
    host = F.col("host")
    path = F.col("path")
    rule = F.col("rule")
    valid_rules = (
        rules.select(_lower_ascii(host).alias("host"), path, "verdict")
        .filter(
            (host != "")
            & ((path == "") | path.startswith("/"))
            & F.col("verdict").isin(ALLOW, BLOCK)
        )
        .withColumn("rule", F.concat(host, path))
    )
    n_rules, n_bytes, host_depths, path_lengths = valid_rules.agg(
        F.count("*"),
        F.coalesce(F.sum(F.octet_length(rule) + _RULE_OVERHEAD_BYTES), F.lit(0)),
        F.collect_set(_host_depth(host)),
        F.collect_set(F.length(path)),
    ).first()
    valid_rules = valid_rules.select(rule, "verdict")

    urls = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    bloom = BlockedBloomFilter.of(valid_rules, "rule", n_rules, bits_per_key)
    candidates = bloom.possible(
        _explode_candidate_rules(urls.select(host, path), host_depths, path_lengths),
        "rule",
    )
    if n_bytes <= Limits.of(pages).broadcast_bytes:
        matches = candidates.join(F.broadcast(valid_rules), "rule")
    else:
        # One rule may match a third of the web, so the hottest join keys are still broadcast to avoid skew.
        strictest_rules = valid_rules.groupBy("rule").agg(
            F.max("verdict").alias("verdict")
        )
        matched_rules = (
            candidates.groupBy("rule")
            .count()
            .hint("shuffle_hash")
            .join(strictest_rules, "rule")
        )
        matches = skew_aware_join(
            candidates, matched_rules, ["rule"], "count", row_bytes=n_bytes // n_rules
        )

    precedence = F.struct(
        F.length(rule), F.length(F.substring_index(rule, "/", 1)), "verdict", rule
    )
    best_matches = store(
        matches.groupBy(host, path).agg(F.max(precedence).alias("claim"))
    )
    return urls.join(best_matches, ["host", "path"], "left").select(
        *urls.columns,
        "claim.rule",
        F.coalesce("claim.verdict", F.lit(unlisted)).alias("verdict")
    )


def _host_depth(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def _explode_candidate_rules(
    urls: DataFrame, host_depths: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode each URL into one row per candidate ``rule``, using the host depths and path lengths in the rule list."""

    def explode_up_to(sizes: list[int], max_col: str) -> Column:
        return F.explode(
            F.filter(
                F.lit(sorted(sizes)).cast("array<int>"),
                lambda size: size <= F.col(max_col),
            )
        )

    return (
        urls.withColumns(
            {"own_depth": _host_depth(F.col("host")), "own_length": F.length("path")}
        )
        .withColumn("depth", explode_up_to(host_depths, "own_depth"))
        .withColumn("length", explode_up_to(path_lengths, "own_length"))
        .select(
            *urls.columns,
            F.expr("substring_index(host, '.', -depth) || left(path, length)").alias(
                "rule"
            )
        )
    )

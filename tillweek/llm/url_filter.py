"""Match URLs against allow and block rules using an equi-join on hashed lookup expressions.

A rule specifies a host and a path prefix. Each URL is expanded into the few host suffix and path
prefix combinations that could match a rule. These are joined to the rules on a four-byte SHA-256
prefix, and matches are verified against the full digest. URLs are never compared with rules that
cannot match, so this scales to many millions of rules.

A small rule set with few *shapes* (host label count, path length) is broadcast and joined once per
shape to avoid shuffling the pages. Otherwise, the expressions are exploded into rows and each URL's
highest-priority rule is joined back to the pages. Both strategies produce the same result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillweek.functions.columns import fill_null
from tillweek.operators.joins import fits_broadcast, lookup_join
from tillweek.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
HASH_PREFIX_BYTES = 4
MOST_JOINS_IN_PLACE = 16

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = HASH_PREFIX_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each row's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence; ties prefer block rules, then the longer host. If no rule matches,
    ``rule`` is null and the verdict is ``default``. A null rule path matches every path. Rules with
    a missing host or an unknown verdict are ignored.

    All rows are preserved, including duplicates, and existing columns with these four names are
    overwritten. URLs are never truncated. Empty input produces an empty result.
    """
    parsed_df = pages.select(
        F.struct("*").alias("row"),
        _lower_ascii(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    rule_index = stage(_build_rule_index(rules, prefix_bytes))
    shapes = (
        rule_index.select("labels", "path_length")
        .distinct()
        .take(MOST_JOINS_IN_PLACE + 1)
    )
    if len(shapes) <= MOST_JOINS_IN_PLACE and fits_broadcast(rule_index):
        matched_df = _match_by_broadcast(parsed_df, rule_index, shapes, prefix_bytes)
    else:
        matched_df = _match_by_shuffle(parsed_df, rule_index, prefix_bytes)
    new_cols = {name: F.col(name) for name in ("host", "path")} | {
        "rule": F.col("best.rule")
    }
    row = F.col("row")
    for name, value in (
        new_cols | {"verdict": fill_null("best.verdict", default)}
    ).items():
        row = row.withField(name, value)
    return matched_df.select(row.alias("row")).select("row.*")


def _extract_url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _with_hashes(df: DataFrame, expression: Column, prefix_bytes: int) -> DataFrame:
    hashed_df = df.withColumn("digest", F.unhex(F.sha2(expression, 256)))
    return hashed_df.withColumn("hash_prefix", F.substring("digest", 1, prefix_bytes))


def _build_lookup_expression(num_labels: Column, path_length: Column) -> Column:
    """Concatenate the last ``num_labels`` host labels and the first ``path_length`` path characters."""
    host_suffix = F.slice(F.split("host", r"\."), -num_labels, num_labels)
    return F.concat(F.array_join(host_suffix, "."), F.left("path", path_length))


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return each distinct rule's hashes, shape and priority (``claim``; the highest is applied)."""
    host = F.col("host")
    path = F.col("path")
    rule = F.concat("host", "path")
    is_valid = (
        (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    )
    priority = F.struct(F.length(rule), "verdict", F.length(host), rule.alias("rule"))
    distinct_rules = (
        rules.select(
            "verdict",
            _lower_ascii(host).alias("host"),
            fill_null(path, "").alias("path"),
        )
        .where(is_valid & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(host, path)
        .agg(F.max("verdict").alias("verdict"))
    )
    return _with_hashes(distinct_rules, rule, prefix_bytes).select(
        "hash_prefix",
        F.col("digest").alias("rule_digest"),
        priority.alias("claim"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        path.endswith("/").alias("ends_at_slash"),
    )


def _match_by_broadcast(
    parsed_df: DataFrame,
    rule_index: DataFrame,
    shapes: list[tuple[int, int]],
    prefix_bytes: int,
) -> DataFrame:
    """Add the highest-priority match as ``best``, broadcasting the rules to avoid shuffling pages."""
    entry = F.struct("rule_digest", "claim")
    rules_by_prefix = F.broadcast(
        rule_index.groupBy("hash_prefix").agg(F.collect_list(entry).alias("hits"))
    )
    verified_hits = F.filter("hits", lambda hit: hit.rule_digest == F.col("digest"))
    matched_df = parsed_df.withColumn(
        "best", F.lit(None).cast(rule_index.schema["claim"].dataType)
    )
    for shape in shapes:
        probes = _with_hashes(
            matched_df, _build_lookup_expression(*map(F.lit, shape)), prefix_bytes
        )
        best_match = F.greatest("best", F.get(verified_hits, 0)["claim"]).alias("best")
        matched_df = probes.join(rules_by_prefix, "hash_prefix", "left").select(
            *parsed_df.columns, best_match
        )
    return matched_df


def _match_by_shuffle(
    parsed_df: DataFrame, rule_index: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Add the highest-priority match as ``best``, for a rule set of any size."""
    expression = _build_lookup_expression(F.col("labels"), F.col("path_length"))
    probes = _with_hashes(
        _explode_url_shapes(parsed_df, rule_index), expression, prefix_bytes
    )
    best_matches = (
        lookup_join(
            probes,
            rule_index.select("hash_prefix", "rule_digest", "claim"),
            "hash_prefix",
            "inner",
        )
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max("claim").alias("best"))
    )
    return lookup_join(parsed_df, best_matches, ["host", "path"])


def _explode_url_shapes(parsed_df: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Explode each URL into one row per (``labels``, ``path_length``) pair that a rule could match."""
    length = F.col("path_length")
    shape_values = rule_index.agg(
        F.collect_set("labels"),
        F.collect_set(length),
        F.collect_set(F.when(~F.col("ends_at_slash"), length)),
    ).first()
    label_counts, path_lengths, mid_segment_lengths = (
        F.lit(values).cast("array<int>") for values in shape_values
    )

    def is_candidate_length(length: Column) -> Column:
        ends_at_slash = F.substr("path", length, F.lit(1)) == "/"
        return (length <= F.length("path")) & (
            ends_at_slash | F.array_contains(mid_segment_lengths, length)
        )

    candidate_label_counts = F.filter(
        label_counts, lambda count: count <= F.size(F.split("host", r"\."))
    )
    return (
        parsed_df.select("host", "path")
        .withColumn(
            "path_length", F.explode(F.filter(path_lengths, is_candidate_length))
        )
        .withColumn("labels", F.explode(candidate_label_counts))
    )

"""URL filtering against an arbitrarily large list of allow and block rules for hosts and path prefixes."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count,
    explode,
    from_json,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
)

from hushgate.llm.frames import unique_column_name, flatten_struct
from hushgate.operators.joins import skew_aware_join, prefilter_by_keys
from hushgate.sources.workspace import IterationTable

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SHORT_HASH_DIGITS = 8


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Assign each `url` the verdict of the longest matching rule in `rules` (`host`, `path`, `verdict`).

    A rule matches its host and all subdomains if the URL's path starts with the rule's path. Ties go to block rules,
    then to the longer host. If no rule matches, `rule` is null and `verdict` is `default`.

    Each distinct address is expanded into host suffixes and path prefixes. These are joined to the rules on a 32-bit
    SHA-256 prefix, and matches are verified against the full digest.

    Adds `host`, `path`, `rule` and `verdict`, replacing any columns with those names. The host follows the first
    `://` and is ASCII-lowercased; the path is not normalized. Both are empty if the URL is null or has no `://`.
    Duplicate pages are preserved. A null rule path is treated as empty, and rules with a null host or verdict are
    ignored.
    """
    rule_table = IterationTable(
        _hash_rules(rules), rules=count("*"), shapes=collect_set("shape")
    )
    addresses = pages.select(_parse_url("url").alias("address")).distinct()
    expanded = addresses.select(
        "address",
        explode(_lookup_expressions(rule_table.totals["shapes"])).alias("expression"),
    )
    hashed = _with_hash_prefix(
        expanded.select(
            "address", _expression_digest(col("expression")).alias("digest")
        )
    )

    candidates = prefilter_by_keys(
        hashed, rule_table.rows.select("short_hash"), rule_table.totals["rules"]
    )
    rule_digests = rule_table.rows.select(
        "short_hash", col("digest").alias("rule_digest"), "precedence"
    )
    matches = skew_aware_join(
        candidates,
        rule_digests,
        ["short_hash"],
        "inner",
        col("digest") == col("rule_digest"),
    )
    best_matches = matches.groupBy("address").agg(
        F.max("precedence").alias("precedence")
    )

    match_col = unique_column_name(pages, "_winner")
    joined = pages.join(
        best_matches.select(struct("*").alias(match_col)),
        _parse_url("url") == col(match_col).address,
        "left",
    )
    best_rule = col(match_col).precedence
    result = (
        _parse_url("url")
        .withField("rule", best_rule.rule)
        .withField("verdict", coalesce(best_rule.verdict, lit(default)))
    )
    return flatten_struct(joined, result).drop(match_col)


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_url(url_col: str) -> Column:
    host, path = (
        regexp_extract(coalesce(url_col, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return struct(_lower_ascii(host).alias("host"), path.alias("path"))


def _expression_digest(expression: Column) -> Column:
    # A host cannot contain "#", so distinct expressions never concatenate to the same string.
    return sha2(concat(expression.host, lit("#"), expression.path), 256)


def _with_hash_prefix(df: DataFrame) -> DataFrame:
    short_hash = conv(substring("digest", 1, _SHORT_HASH_DIGITS), 16, 10).cast("long")
    return df.withColumns({"short_hash": short_hash, "digest": unhex("digest")})


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path, and return their hashes, `shape` and `precedence` (highest wins)."""
    normalized = rules.select(
        _lower_ascii("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rule = concat("host", "path")
    precedence = struct(
        length(rule),
        col("verdict") == BLOCK,
        length("host"),
        rule.alias("rule"),
        "verdict",
    )
    deduplicated = (
        normalized.dropna()
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("precedence"))
    )
    shape = struct(
        size(split("host", r"\.")).alias("labels"), length("path").alias("path_length")
    )
    digest = _expression_digest(struct("host", "path"))
    return _with_hash_prefix(
        deduplicated.select(digest.alias("digest"), shape.alias("shape"), "precedence")
    )


def _lookup_expressions(shapes: list[tuple[int, int]]) -> Column:
    """Expand `address` into a host suffix and path prefix for each rule shape (host label count, path length).

    A rule can end anywhere in a path. Generating only the shapes in use keeps the expansion small even for long URLs.
    """
    host = col("address").host
    path = col("address").path
    label_count = regexp_count(host, lit(r"\.")) + 1
    rule_shapes = from_json(lit(str(sorted(map(list, shapes)))), "array<array<int>>")
    return transform(
        F.filter(
            rule_shapes,
            lambda shape: (shape[0] <= label_count) & (shape[1] <= length(path)),
        ),
        lambda shape: struct(
            call_function("substring_index", host, lit("."), -shape[0]).alias("host"),
            left(path, shape[1]).alias("path"),
        ),
    )

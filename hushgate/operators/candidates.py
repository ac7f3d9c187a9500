"""Candidate generation: narrow a word list down to the entries that could match each text.

Entries match only whole words, and masking removes only whole words, so every alphanumeric run in a matching entry
is also an alphanumeric run in the original text. Each entry is indexed by its longest run (its anchor), and each text
probes the index with its own runs. The cost per text therefore scales with text length rather than list size. An entry
with no letters or digits is indexed by its first symbol, or else by the empty string, which every text looks up.
"""

import json
from collections import Counter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    from_json,
    get,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hushgate import limits
from hushgate.functions.masking import MASK
from hushgate.functions.text import LETTER_OR_DIGIT, fold_case, is_blank, lower_case
from hushgate.operators.joins import skew_aware_join
from hushgate.operators.timeline import AsOf, Timeline
from hushgate.sources.workspace import materialize

# The column that `with_candidates` adds.
CANDIDATES_COLUMN = "_candidates"

_ALPHANUMERIC_RUN_PATTERN = f"{LETTER_OR_DIGIT}+"
_SYMBOL_PATTERN = rf"[^\s{MASK}]"
_ANCHOR_PATTERN = rf"{_ALPHANUMERIC_RUN_PATTERN}|{_SYMBOL_PATTERN}|\z"


class WordIndex:
    """Index of a static list with a lowercase `entry` column or, with `asof`, of a changelog that also has `active`.

    A list within the size limits is inlined in the query plan, which avoids a shuffle. Entries that are very long or
    change very often are looked up by a join instead. If the rest is still too large, the whole list is joined.
    """

    def __init__(
        self, words: DataFrame, asof: AsOf | None = None, unicode_case: bool = False
    ):
        self.unicode_case = unicode_case
        self._normalize = fold_case if unicode_case else lower_case
        entries = words.filter(~is_blank(col("entry"))).select(
            "entry",
            _extract_anchor(self._normalize(col("entry"))).alias("_anchor"),
            *([*asof.columns, "active"] if asof else []),
        )
        inline_rows, join_df = _split_inline_and_joined(entries)
        self._inline = _inline_candidates(inline_rows, dict(entries.dtypes), asof)
        self._joined = None if join_df is None else _JoinedEntryIndex(join_df, asof)

    def with_candidates(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add a sorted array of banned entries that is a superset of those that can match the row's text."""
        normalized = self._normalize(col(text))
        candidates = self._inline
        enriched_df = df
        if self._joined is not None:
            enriched_df = self._joined.with_candidates(df, col(text), normalized)
            candidates = concat(candidates, coalesce(CANDIDATES_COLUMN, array()))

        def might_match(entry: Column) -> Column:
            # Most phrases that share an anchor are not in the text. One with an asterisk may match after masking.
            return entry.contains(MASK) | col("_normalized").contains(
                self._normalize(entry)
            )

        filtered = coalesce(sort_array(F.filter(candidates, might_match)), array())
        return enriched_df.withColumn("_normalized", normalized).select(
            *df.columns, filtered.alias(CANDIDATES_COLUMN)
        )


def _split_inline_and_joined(entries: DataFrame) -> tuple[list[Row], DataFrame | None]:
    """Return the rows to inline in the query plan and a DataFrame of the rows to join, or None if all are inlined."""
    if (all_rows := _collect_if_small(entries)) is not None:
        return all_rows, None
    spark = entries.sparkSession
    is_too_long = octet_length("entry") > limits.INLINE_ENTRY_BYTES.of(spark)
    has_too_many_events = col("count") > limits.EVENTS_PER_RULE.of(spark)
    outliers = (
        entries.groupBy("entry").count().filter(is_too_long | has_too_many_events)
    )
    inline_rows = _collect_if_small(
        skew_aware_join(entries, outliers, ["entry"], "left_anti")
    )
    return (
        ([], entries)
        if inline_rows is None
        else (inline_rows, skew_aware_join(entries, outliers, ["entry"], "left_semi"))
    )


def _extract_anchor(entry: Column) -> Column:
    runs = regexp_extract_all(entry, lit(_ALPHANUMERIC_RUN_PATTERN), 0)
    longest_run = array_max(
        transform(runs, lambda run: struct(length(run), run.alias("run")))
    )["run"]
    return coalesce(longest_run, regexp_extract(entry, _SYMBOL_PATTERN, 0))


def _collect_if_small(entries: DataFrame) -> list[Row] | None:
    """Collect all rows, or return None if the row count, entry size or events-per-entry limit is exceeded.

    The first two limits also bound how much data this check collects to the driver.
    """
    spark = entries.sparkSession
    max_rows = limits.INLINE_WORD_ROWS.of(spark)
    is_short = octet_length("entry") <= limits.INLINE_ENTRY_BYTES.of(spark)
    row_struct = struct(
        "*",
        F.hash("_anchor").alias("_hash"),
        col("_anchor").rlike(_ALPHANUMERIC_RUN_PATTERN).alias("_is_run"),
    )
    rows = [
        row[0]
        for row in entries.select(when(is_short, row_struct))
        .limit(max_rows + 1)
        .coalesce(1)
        .collect()
    ]
    if len(rows) > max_rows or None in rows:
        return None
    max_event_count = max(Counter(row["entry"] for row in rows).values(), default=0)
    return rows if max_event_count <= limits.EVENTS_PER_RULE.of(spark) else None


def _build_literal_hash_table(
    rows: list[Row], num_buckets: int, event_types: dict[str, str]
) -> Column:
    """Build a literal array of small anchor-to-entries maps. Bucketing avoids Spark's linear scan of one large map."""
    by_entry: dict[str, dict] = {}
    buckets: list[dict] = [{} for _ in range(num_buckets)]
    for row in rows:
        if row["entry"] not in by_entry:
            by_entry[row["entry"]] = {"entry": row["entry"], "events": []}
            buckets[row["_hash"] % num_buckets].setdefault(row["_anchor"], []).append(
                by_entry[row["entry"]]
            )
        by_entry[row["entry"]]["events"].append(
            {name: row[name] for name in event_types}
        )
    fields_ddl = ", ".join(f"`{name}`: {dtype}" for name, dtype in event_types.items())
    events_ddl = f", events: array<struct<{fields_ddl}>>" if event_types else ""
    return from_json(
        lit(json.dumps(buckets)),
        f"array<map<string, array<struct<entry: string{events_ddl}>>>>",
    )


def _inline_candidates(
    rows: list[Row], dtypes: dict[str, str], asof: AsOf | None
) -> Column:
    if not rows:
        return array().cast("array<string>")
    num_buckets = 2 ** len({row["_anchor"] for row in rows}).bit_length()
    hash_table = _build_literal_hash_table(
        rows,
        num_buckets,
        {name: dtypes[name] for name in (*asof.columns, "active")} if asof else {},
    )
    anchor_pattern = (
        _ALPHANUMERIC_RUN_PATTERN
        if all(row["_is_run"] for row in rows)
        else _ANCHOR_PATTERN
    )
    anchors = regexp_extract_all("_normalized", lit(anchor_pattern), 0)

    def lookup_entries(anchor: Column) -> Column:
        return get(hash_table, F.hash(anchor).bitwiseAND(num_buckets - 1))[anchor]

    matched_anchors = array_distinct(
        F.filter(anchors, lambda anchor: lookup_entries(anchor).isNotNull())
    )
    candidates = flatten(transform(matched_anchors, lookup_entries))
    if asof:
        candidates = F.filter(
            candidates, lambda candidate: _is_active_as_of(candidate["events"], asof)
        )
    return array_distinct(candidates["entry"])


def _is_active_as_of(events: Column, asof: AsOf) -> Column:
    def is_visible(event: Column) -> Column:
        visible = event[asof.at] <= col(asof.at)
        for name in asof.scope:
            visible &= event[name] == col(name)
        return visible

    return array_max(F.filter(events, is_visible))["active"]


class _JoinedEntryIndex:
    """Join-based entry lookup. Lookup tables are materialized first so that Spark can broadcast them if small."""

    def __init__(self, entries: DataFrame, asof: AsOf | None):
        self._entries = materialize(entries.select("_anchor", "entry").distinct())
        self._timeline = (
            Timeline(entries.drop("_anchor"), ["entry"], asof) if asof else None
        )
        self._keys = ["_text_hash", *(asof.columns if asof else [])]

    def with_candidates(
        self, df: DataFrame, text: Column, normalized: Column
    ) -> DataFrame:
        """Add candidate entries, joined by text hash. Collisions are harmless: the extra candidates match nothing."""
        keyed = df.withColumn("_text_hash", xxhash64(text))
        anchors = array_distinct(
            regexp_extract_all(normalized, lit(_ANCHOR_PATTERN), 0)
        )
        probes = keyed.select(*self._keys, explode(anchors).alias("_anchor"))
        matches = skew_aware_join(probes, self._entries, ["_anchor"], "inner")
        if self._timeline:
            matches = self._timeline.join(matches).filter("active")
        candidates = matches.groupBy(*self._keys).agg(
            collect_set("entry").alias(CANDIDATES_COLUMN)
        )
        return skew_aware_join(keyed, materialize(candidates), self._keys)

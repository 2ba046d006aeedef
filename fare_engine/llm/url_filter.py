"""Allow or block URLs by host and path rules, using a sort-merge range join.

With host labels reversed, a rule's key is a prefix of the keys of the URLs it matches, so it defines an interval
in their sort order. These intervals are either nested or disjoint. Rules and URLs are therefore sorted together,
and a single sweep with a stack of open intervals finds each URL's longest prefix match. Neither side is broadcast
or held in memory.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    substring,
    translate,
)

from fare_engine.llm.batches import make_sliced_arrow_udf
from fare_engine.llm.frames import (
    join_derived_columns,
    lot,
    get_shuffle_partitions,
    bottom_k_sample,
    stored,
)

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLED_KEYS_PER_RANGE = 20
_BOUNDARY_BYTES = 256
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule`` and the ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``. Both are
    empty for a null URL or one without ``://``. ``rules_df`` has the columns host, path and verdict. A rule matches
    URLs on its host or any subdomain whose path starts with the rule's path. The longest rule takes precedence;
    ties prefer the longer host, then block over allow. If no rule matches, ``rule`` is null and the verdict is
    ``default``.

    A null rule path is treated as empty. Rules without a host, with a query or fragment, or with a verdict other
    than allow or block are ignored. Duplicate pages are preserved, and either input may be empty.
    """
    parsed_df = pages_df.withColumns(
        {"host": _lower_ascii(_extract_url_part(1)), "path": _extract_url_part(2)}
    )
    intervals_df = _build_rule_intervals(rules_df)
    depths = intervals_df.agg(collect_set("depth")).first()[0]
    url_keys_df = _build_url_keys(parsed_df.select("host", "path"), depths)
    matches_df = _range_partition_and_sort(intervals_df, url_keys_df).mapInArrow(
        _match_sorted_urls,
        "host string, path string, rule_host string, rule_path string, verdict string",
    )
    rule = concat("rule_host", "rule_path")
    precedence = struct(
        length(rule), length("rule_host"), "verdict", rule.alias("rule")
    )
    best_matches_df = matches_df.groupBy(struct("host", "path").alias("key")).agg(
        F.max(precedence).alias("best")
    )
    return join_derived_columns(
        parsed_df,
        struct("host", "path"),
        stored(best_matches_df.select("key", "best.rule", "best.verdict")),
        lambda matched: {
            "rule": matched.rule,
            "verdict": coalesce(matched.verdict, lit(default)),
        },
    )


def _extract_url_part(group: int) -> Column:
    return coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_depth() -> Column:
    return size(split("host", r"\."))


def _reversed_host_key(host: Column, *suffixes: Column | str) -> Column:
    """Build a sort key such as ``org.example?/en/``. The ``?`` separator cannot occur in a host or path."""
    return concat(
        array_join(reverse(split(host, r"\.")), "."), lit("?"), *suffixes
    ).cast("binary")


def _build_rule_intervals(rules_df: DataFrame) -> DataFrame:
    normalized_df = rules_df.select(
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    is_valid = (
        (col("host") != "")
        & ~concat("host", "path").rlike("[?#]")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    return normalized_df.where(is_valid).withColumns(
        {"key": _reversed_host_key(col("host"), "path"), "depth": _host_depth()}
    )


def _build_url_keys(urls_df: DataFrame, depths: list[int]) -> DataFrame:
    """Build a join key for each of a URL's domain suffixes that has as many labels as some rule's host.

    Keys are salted with the input partition id, so that a hot URL can be split across range partitions.
    """
    domains_df = urls_df.withColumn("depth", explode(lit(depths).cast("array<int>")))
    domain = expr("substring_index(host, '.', -depth)")
    key = _reversed_host_key(
        domain, "path", lit("#"), spark_partition_id().cast("string")
    )
    return domains_df.where(col("depth") <= _host_depth()).select(
        "host", "path", key.alias("key")
    )


def _range_partition_and_sort(
    intervals_df: DataFrame, url_keys_df: DataFrame
) -> DataFrame:
    """Range-partition and sort both sides, balanced by URL count. Rules are replicated to every range they overlap."""
    num_partitions = get_shuffle_partitions(url_keys_df.sparkSession)
    sample_df = bottom_k_sample(
        url_keys_df,
        lot("range", "key", "host"),
        num_partitions * _SAMPLED_KEYS_PER_RANGE,
    )
    keys = sorted(
        bytes(key)
        for (key,) in sample_df.select(substring("key", 1, _BOUNDARY_BYTES)).collect()
    )
    boundaries = np.array(
        keys[_SAMPLED_KEYS_PER_RANGE::_SAMPLED_KEYS_PER_RANGE], object
    )
    range_id_udf = make_sliced_arrow_udf(
        lambda batch: pa.array(
            boundaries.searchsorted(batch.to_numpy(zero_copy_only=False), "right"),
            pa.int32(),
        ),
        "int",
    )
    overlapping_ranges = sequence(
        range_id_udf(col("key")),
        range_id_udf(concat("key", lit(_UPPER_BOUND_SENTINEL))),
    )
    rules_df = intervals_df.select(
        "host", "path", "key", "verdict", explode(overlapping_ranges).alias("range")
    )
    combined_df = rules_df.unionByName(
        url_keys_df.withColumn("range", range_id_udf(col("key"))),
        allowMissingColumns=True,
    )
    return combined_df.repartitionById(num_partitions, "range").sortWithinPartitions(
        "key", asc_nulls_last("verdict")
    )


def _match_sorted_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each URL's longest prefix match. Rules must sort before their URLs, and allow before block on equal keys."""
    rule_stack = []
    for batch in batches:
        matches = []
        for key, host, path, verdict in zip(
            *(batch[name].to_pylist() for name in ("key", "host", "path", "verdict"))
        ):
            while rule_stack and (
                key == rule_stack[-1][0] or not key.startswith(rule_stack[-1][0])
            ):
                rule_stack.pop()
            if verdict is not None:
                rule_stack.append((key, host, path, verdict))
            elif rule_stack:
                matches.append((host, path, *rule_stack[-1][1:]))
        if matches:
            yield pa.record_batch(
                list(zip(*matches)),
                ["host", "path", "rule_host", "rule_path", "verdict"],
            )

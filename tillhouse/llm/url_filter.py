"""URL allow and block rules, applied with a sort-merge range join.

Reversing the labels of `www.example.com` gives the key `com.example.www.`, so a host and all its
subdomains form one key interval. These intervals are either nested or disjoint. URLs and rules are
range-partitioned on the same boundaries and sorted together, and one sweep per partition tracks the
active rules on a stack. Rules are never broadcast, so the blocklist can be any size.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import ColumnFunction, make_batch_udf, readable
from tillhouse.operators.frames import get_default_partition_count, union_all

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_SAMPLES_PER_PARTITION = 20
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default_verdict: str = ALLOW,
    id_column: str = "page_id",
) -> DataFrame:
    """Return each row's id, the `host` and `path` of its `url`, the matching `rule` and `verdict`.

    A rule (`RULE_SCHEMA`) matches its host and all subdomains when its path is a prefix of the URL
    path. The longest match (host plus path) wins; ties go to the longer host, then to `block`. With
    no match, `rule` is null and the verdict is `default_verdict`. A URL that is null or lacks `://`
    has an empty host and path, and any URL without a host is blocked.

    Host matching is ASCII case-insensitive. A rule without a path matches all paths; a rule without
    a host or verdict is ignored. Null ids and duplicate rows are processed normally, empty input
    returns no rows, and other columns are ignored.
    """
    url = readable("url")
    host = _ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1))
    urls_df = pages_df.select(
        F.col(id_column).alias("id"),
        host.alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        _key(host).alias("key"),
        # Salt the key so that a very common host can be split across partitions, avoiding skew.
        F.shiftrightunsigned(F.xxhash64(id_column, url), 1).alias("salt"),
    )
    num_partitions = get_default_partition_count(pages_df.sparkSession)
    partitioner = _build_range_partitioner(urls_df, num_partitions)
    url_ranges_df = urls_df.withColumn("range", partitioner("key", "salt")).drop("salt")
    combined_df = union_all(
        [url_ranges_df, _expand_rule_intervals(rules_df, partitioner)]
    )
    sorted_df = combined_df.repartitionById(
        num_partitions, "range"
    ).sortWithinPartitions("range", "key", F.isnull("verdict"))
    matches_df = sorted_df.mapInArrow(
        _match_sorted_urls,
        urls_df.select("id", "host", "path", *_null_match_columns()).schema,
    )
    fallback = F.when(F.col("host") == "", BLOCK).otherwise(default_verdict)
    classified_df = matches_df.withColumn("verdict", F.coalesce("verdict", fallback))
    return classified_df.withColumnRenamed("id", id_column)


def _expand_rule_intervals(
    rules_df: DataFrame, partitioner: ColumnFunction
) -> DataFrame:
    """Replicate each rule to every range partition that its key interval overlaps."""
    host = _ascii_lower(readable("host"))
    keyed_df = rules_df.filter((host != "") & F.isnotnull("verdict")).select(
        "verdict",
        host.alias("host"),
        readable("path").alias("path"),
        _key(host).alias("key"),
    )
    # Keys end in "." and "/" is the next ASCII character, which gives an exclusive upper bound.
    end_key = F.regexp_replace("key", r"\.\z", "/")
    sentinel_salt = F.lit(-1).cast("long")
    partition_ids = F.sequence(
        partitioner("key", sentinel_salt), partitioner(end_key, sentinel_salt)
    )
    return keyed_df.withColumn("range", F.explode(partition_ids))


def _build_range_partitioner(urls_df: DataFrame, num_partitions: int) -> ColumnFunction:
    """Return a UDF that maps a key and salt to one of `num_partitions` balanced ranges.

    Boundaries come from a size-limited sample. They affect only load balancing, not verdicts.
    """
    sample_size = num_partitions * _SAMPLES_PER_PARTITION
    sample_df = urls_df.filter(
        F.col("salt") % (urls_df.count() // sample_size + 1) == 0
    ).select("key", "salt")
    sample = sorted(map(tuple, sample_df.distinct().limit(2 * sample_size).collect()))
    bounds = [
        sample[len(sample) * i // num_partitions]
        for i in range(1, num_partitions)
        if sample
    ]

    def get_partition_ids(keys: pa.Array, salts: pa.Array) -> pa.Array:
        salted_keys = zip(keys.to_pylist(), salts.to_pylist())
        return pa.array(
            [bisect_right(bounds, salted_key) for salted_key in salted_keys], pa.int32()
        )

    return make_batch_udf(urls_df.sparkSession, get_partition_ids, "int")


@dataclass
class _ActiveHostRules:
    """The rules for one host whose key interval contains the current sweep position."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != BLOCK:
            self.verdicts[path] = verdict
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        for length in self.path_lengths:
            if verdict := self.verdicts.get(path[:length]):
                yield self.host + path[:length], verdict


def _match_sorted_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules. Input must be sorted by key, with each key's rules before its URLs."""
    stack: list[_ActiveHostRules] = []
    for batch in batches:
        matches = []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                candidates = (
                    rule
                    for host_rules in reversed(stack)
                    for rule in host_rules.fitting(path)
                )
                matches.append(
                    max(candidates, key=lambda rule: len(rule[0]), default=(None, None))
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_ActiveHostRules(key, host))
            stack[-1].add(path, verdict)
        output_batch = batch.filter(batch["verdict"].is_null()).select(
            ["id", "host", "path"]
        )
        for i, name in enumerate(("rule", "verdict")):
            values = pa.array([match[i] for match in matches], batch["host"].type)
            output_batch = output_batch.append_column(name, values)
        yield output_batch


def _null_match_columns() -> list[Column]:
    return [F.lit(None).cast("string").alias(name) for name in ("rule", "verdict")]


def _key(host: Column) -> Column:
    return F.concat_ws(".", F.reverse(F.split(host, r"\.")), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

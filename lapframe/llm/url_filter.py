"""Allow or block URLs by host and path rules, using a sort-merge range join.

With its labels reversed, ``www.example.org`` has the key ``org.example.www.``, and a rule for ``example.org``
covers the interval of keys that start with ``org.example.``. These intervals nest and never partially overlap. Pages
and rules are therefore sorted together, and a single scan with a stack of open intervals finds every page's rules.

Neither side is broadcast. The key range is partitioned into blocks with roughly equal page counts, even within a
single hot host, and each rule is replicated to every block that its interval overlaps.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    reverse,
    sequence,
    spark_partition_id,
    split,
    translate,
    when,
    xxhash64,
)

from lapframe.operators.blocks import BLOCK_COL, find_block_boundaries
from lapframe.session import compute_num_partitions

VERDICTS = ("allow", "block")
MIN_PAGES_PER_BLOCK = 1_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Classify each ``url`` in ``pages`` using ``rules``, a table of ``host``, ``path`` and ``verdict``.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``url``. The host runs from the first ``://``
    to the next ``/``, ``?`` or ``#`` and has A-Z lower-cased; the path continues to the next ``?`` or ``#``. A rule
    matches its host and all subdomains if its path is a prefix of the page's. The longest ``rule`` (host and path
    concatenated) takes precedence; ties go to the more specific host, and then to ``block``. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Every row is classified, including duplicates and
    rows without an id; other columns are ignored. A rule without a host is ignored, one without a path matches every
    path, and any verdict other than ``allow`` blocks. Either table may be empty.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    url = coalesce(col("url"), lit(""))
    keyed_pages = pages.select(
        "page_id",
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        "url",
    ).withColumn("key", _host_key())
    keyed_rules = (
        rules.filter(col("host") != "")
        .select(
            _lower_ascii(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
            when(col("verdict") == "allow", "allow")
            .otherwise("block")
            .alias("verdict"),
        )
        .distinct()
        .withColumn("key", _host_key())
    )
    merged = _assign_blocks(keyed_pages, keyed_rules).repartition(BLOCK_COL)
    id_type = keyed_pages.schema["page_id"].dataType.simpleString()
    schema = f"page_id {id_type}, host string, path string, rule string, verdict string, url string"
    classified = merged.sortWithinPartitions(
        BLOCK_COL, "key", asc_nulls_last("verdict")
    ).mapInArrow(_classify_sorted_pages, schema)
    return classified.withColumn("verdict", coalesce("verdict", lit(default)))


def _lower_ascii(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(terminator: str = ".") -> Column:
    return concat(array_join(reverse(split("host", r"\.")), "."), lit(terminator))


def _assign_blocks(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Union pages and rules, assigning each row a block id. Only rules have a ``verdict``."""
    page_count = pages.count()
    block_count = max(
        compute_num_partitions(pages.sparkSession, page_count, MIN_PAGES_PER_BLOCK), 1
    )
    # Salting with the input partition id spreads out even identical rows, and is stable across task retries.
    order = ["key", xxhash64("page_id", "url", spark_partition_id())]
    boundaries = find_block_boundaries(pages, [], order, ceil(page_count / block_count))
    if boundaries is None:
        return pages.unionByName(rules, allowMissingColumns=True).withColumn(
            BLOCK_COL, lit(0)
        )

    # "/" is the character after ".", so it gives the exclusive upper bound of the keys prefixed by a rule's key.
    min_hash = lit(-(1 << 63))
    rule_ranges = boundaries.assign(
        boundaries.assign(rules, ["key", min_hash], "first"),
        [_host_key("/"), min_hash],
        "last",
    )
    replicated_rules = rule_ranges.withColumn(
        BLOCK_COL, explode(sequence("first", "last"))
    ).drop("first", "last")
    return boundaries.assign(pages, order).unionByName(
        replicated_rules, allowMissingColumns=True
    )


@dataclass
class _ActiveHostRules:
    """The rules for one host whose key interval contains the current scan position."""

    block: int
    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)


def _classify_sorted_pages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Classify sorted pages, keeping only the rules for the current host and its parent domains in memory."""
    stack: list[_ActiveHostRules] = []
    for batch in batches:
        matches = []
        columns = (
            batch[name].to_pylist()
            for name in (BLOCK_COL, "key", "host", "path", "verdict")
        )
        for block, key, host, path, verdict in zip(*columns):
            while stack and not (
                stack[-1].block == block and key.startswith(stack[-1].key)
            ):
                stack.pop()
            if verdict is None:
                matches.append(_find_longest_matching_rule(stack, path))
                continue
            if not stack or stack[-1].key != key:
                stack.append(_ActiveHostRules(block, key, host))
            stack[-1].verdicts[path] = verdict
            stack[-1].path_lengths.add(len(path))
        if matches:
            page_batch = batch.filter(batch["verdict"].is_null()).select(
                ["page_id", "host", "path", "url"]
            )
            rules, verdicts = (
                pa.array(column, pa.string()) for column in zip(*matches)
            )
            yield page_batch.add_column(3, "rule", rules).add_column(
                4, "verdict", verdicts
            )


def _find_longest_matching_rule(
    stack: list[_ActiveHostRules], path: str
) -> tuple[str | None, str | None]:
    matches = (
        (rules.host + path[:length], rules.verdicts[path[:length]])
        for rules in reversed(stack)
        for length in rules.path_lengths
        if path[:length] in rules.verdicts
    )
    return max(matches, key=lambda match: len(match[0]), default=(None, None))

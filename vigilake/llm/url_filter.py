"""URL filtering against an arbitrarily large rule table, using a sort-merge range join.

The join key is the host with its labels reversed, followed by the path. All keys prefixed by a
rule's key form an interval, and any two intervals are either nested or disjoint. Each URL emits one
probe row per parent domain that a rule could match. Rules and probes are sorted together, then
scanned with a stack of open rule intervals, longest rule on top. Nothing is grouped by host, which
avoids skew: a host with many pages or rules simply spans several partitions.
"""

import string
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.workspace import materialize

# Separates host from path in a key; it cannot occur in either part of a URL.
_HOST_END = "?"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_PAGE_COLUMNS = ["page_id", "host", "path"]
_RULE_COLUMNS = ["key", "rule", "verdict"]

Rule = tuple[str, str, str]


def apply_url_rules(
    pages_df: DataFrame, rules: DataFrame, default_verdict: str = "allow"
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule` and `verdict` for each page (`page_id`, `url`).

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains if its path is a prefix
    of the URL's. The longest rule takes precedence, then the one with more host labels, then `block`
    over `allow`. Unmatched pages get a null `rule` and `default_verdict`.

    The host is parsed after the first `://` and ASCII-lowercased. A URL that is null or lacks `://`
    has an empty host and path. A rule with a null path matches every path, and one without a host
    or verdict is ignored. Null IDs and duplicate rows are preserved; other columns are ignored.
    """
    rules = rules.where((F.col("host") != "") & F.col("verdict").isNotNull()).select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    depth = F.size(_host_labels())
    depths = sorted(value for (value,) in rules.select(depth).distinct().collect())
    intervals_df = rules.select(
        _lookup_key(depth), F.concat("host", "path").alias("rule"), "verdict"
    )
    probes_df = _build_probes(pages_df, depths or [1])
    sorted_df = materialize(
        intervals_df.unionByName(probes_df, allowMissingColumns=True)
        .orderBy("key", F.asc_nulls_last("verdict"), "page_id")
        .withColumn("part", F.spark_partition_id())
    )
    matches_df = sorted_df.mapInArrow(
        partial(_match_probes, _open_rules_by_partition(sorted_df)),
        sorted_df.drop("key", "part").schema,
    )
    precedence = F.struct(F.length("rule"), "depth", "rule", "verdict")
    row_count = F.count_if(F.col("depth") == min(depths, default=1))
    best_match_df = matches_df.groupBy(*_PAGE_COLUMNS).agg(
        F.max(precedence).alias("best"), row_count.alias("repeats")
    )
    return best_match_df.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "repeats"))
    ).select(
        *_PAGE_COLUMNS,
        "best.rule",
        F.coalesce("best.verdict", F.lit(default_verdict)).alias("verdict")
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _host_labels() -> Column:
    return F.split("host", r"\.")


def _lookup_key(depth: Column) -> Column:
    """Build the join key from the last `depth` host labels, reversed, followed by the path."""
    domain = F.array_join(F.slice(F.reverse(_host_labels()), 1, depth), ".")
    return F.concat(domain, F.lit(_HOST_END), "path").alias("key")


def _build_probes(pages_df: DataFrame, depths: list[int]) -> DataFrame:
    """Emit a probe per page and depth up to the host's label count, always including `depths[0]`."""
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    parsed_df = pages_df.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )
    depth = F.col("depth")
    return (
        parsed_df.select("*", F.explode(F.lit(depths)).alias("depth"))
        .where((depth == depths[0]) | (depth <= F.size(_host_labels())))
        .select("*", _lookup_key(depth))
    )


class _RuleStack:
    """Stack of rules whose intervals contain the current key of a sorted scan, outermost first."""

    def __init__(self, rules: tuple[Rule, ...] = ()):
        self.rules = list(rules)

    def innermost(self, key: str) -> Rule | None:
        while self.rules and not key.startswith(self.rules[-1][0]):
            self.rules.pop()
        return self.rules[-1] if self.rules else None

    def push(self, rule: Rule) -> None:
        """Open the rule's interval, replacing any rule with the same key."""
        enclosing = self.innermost(rule[0])
        if enclosing and enclosing[0] == rule[0]:
            self.rules.pop()
        self.rules.append(rule)


def _open_rules_by_partition(sorted_df: DataFrame) -> dict[int, tuple[Rule, ...]]:
    """Return the stack state at the end of each partition that contains rules.

    Only one chain of nested rules is collected per partition, regardless of its rule count.
    """
    rules_df = sorted_df.where(F.col("rule").isNotNull()).select("part", *_RULE_COLUMNS)
    chains = sorted(
        rules_df.mapInArrow(_trailing_rule_stack, rules_df.schema).collect()
    )
    stack, open_after = _RuleStack(), {}
    for partition_id, chain in groupby(chains, itemgetter(0)):
        for _, *rule in chain:
            stack.push(tuple(rule))
        open_after[partition_id] = tuple(stack.rules)
    return open_after


def _trailing_rule_stack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stack, batch = _RuleStack(), None
    for batch in filter(len, batches):
        for rule in zip(*(batch[name].to_pylist() for name in _RULE_COLUMNS)):
            stack.push(rule)
    if batch is not None:
        partition_ids = [batch["part"][0].as_py()] * len(stack.rules)
        yield pa.record_batch(
            [partition_ids, *map(list, zip(*stack.rules))], batch.schema
        )


def _match_probes(
    open_after: Mapping[int, tuple[Rule, ...]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each probe in a sorted partition its rule by longest prefix match."""
    stack = None
    for batch in filter(len, batches):
        if stack is None:
            partition_id = batch["part"][0].as_py()
            prev_partition_id = max(
                (part for part in open_after if part < partition_id), default=None
            )
            stack = _RuleStack(open_after.get(prev_partition_id, ()))
        names, verdicts = [], []
        for key, name, verdict in zip(
            *(batch[column].to_pylist() for column in _RULE_COLUMNS)
        ):
            if name is None:
                _, name, verdict = stack.innermost(key) or (None, None, None)
                names.append(name)
                verdicts.append(verdict)
            else:
                stack.push((key, name, verdict))
        probes = batch.filter(batch["rule"].is_null()).drop_columns(["key", "part"])
        yield pa.record_batch([names, verdicts, *probes.columns[2:]], probes.schema)

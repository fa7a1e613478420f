"""Benchmark contamination detection using an Aho-Corasick automaton.

Documents and benchmark items are normalized the same way: A-Z is lowercased, and each run of
non-alphanumeric ASCII characters becomes one space. The automaton stores each benchmark word n-gram
padded with spaces, so a single scan of a text finds all matches, and only at word boundaries.
"""

import math
import string
from collections.abc import Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vigilake.llm import arrays
from vigilake.llm.corpus import (
    ROW_KEY,
    PassthroughColumns,
    join_results,
    select_keyed_texts,
    text_or_empty,
    with_text_analysis,
)
from vigilake.llm.expressions import total_span_length, let, merge_spans
from vigilake.llm.scratch import scratch_tables
from vigilake.workspace import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_MATCH_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "hit_words": _SPANS_TYPE,
        "spans": _SPANS_TYPE,
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text_cols: Sequence[str] = ("text",),
    window_words: int = 13,
    min_overlap_percent: int = 5,
    automaton_bytes: int = 8 << 20,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated` to every row of `docs`.

    `items` must have an `item_id` and the columns in `text_cols`, such as a question and its
    answer. Each field is split into n-grams of `window_words` words; shorter fields are used whole.
    `n_hit` counts the words covered by a matching n-gram. A document with matches is contaminated
    if they cover at least `min_overlap_percent` of its words. `spans` holds the matched passages as
    code point offsets into the original text, and `item_ids` their source items as sorted strings.

    Each automaton holds up to `automaton_bytes` of n-grams and uses roughly 50 times that in
    memory. Larger benchmarks are sharded across several automata, with one corpus scan per shard.

    Null and empty texts have no words and are never contaminated. Items with a null ID still count
    as matches but are omitted from `item_ids`. Duplicate items count once. Rows of `docs` are
    evaluated independently of each other, regardless of ID. The five output columns replace any
    existing columns of the same name.
    """
    automata = _broadcast_automata(
        _extract_ngrams(items, text_cols, window_words), automaton_bytes
    )
    passthrough = PassthroughColumns(
        docs, ["n_words", "n_hit", "spans", "item_ids", "contaminated"]
    )
    texts = passthrough.select("doc_id", "text")
    matches = (
        _scan(texts, *automata)
        if len(automata) == 1
        else _scan_in_stages(texts, automata)
    )
    matches = matches.withColumns(
        {
            "n_hit": total_span_length(merge_spans(F.col("hit_words"))),
            "spans": merge_spans(F.col("spans")),
            "item_ids": F.sort_array(F.array_distinct("item_ids")),
        }
    )
    meets_threshold = 100 * F.col("n_hit") >= min_overlap_percent * F.col("n_words")
    return passthrough.restore(
        matches.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)
    )


def _extract_ngrams(
    items: DataFrame, text_cols: Sequence[str], ngram_size: int
) -> DataFrame:
    """Return distinct pairs of a normalized n-gram (`window`) and its source `item_id`."""
    texts = items.select(
        F.col("item_id").cast("string"), F.explode(F.array(*text_cols)).alias("field")
    )
    lowercased = F.translate("field", string.ascii_uppercase, string.ascii_lowercase)
    ngrams = let(
        F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0),
        lambda words: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(words) - ngram_size + 1, F.lit(1))),
            lambda start: F.array_join(F.slice(words, start, ngram_size), " "),
        ),
    )
    item_ngrams = texts.select(F.explode(ngrams).alias("window"), "item_id")
    return item_ngrams.where(F.col("window") != "").distinct()


def _broadcast_automata(ngrams: DataFrame, max_bytes: int) -> list[Broadcast]:
    """Split n-grams into shards of up to about `max_bytes` and broadcast an automaton for each."""
    spark = ngrams.sparkSession
    total_bytes = F.sum(F.octet_length(F.concat_ws(" ", "window", "item_id")))
    with scratch_tables(ngrams, "benchmark") as scratch:
        stored = scratch.store(ngrams, size=total_bytes)
        n_shards = math.ceil((stored.metrics["size"] or 1) / max_bytes)
        patterns = stored.frame.groupBy("window").agg(F.collect_list("item_id"))
        shard = F.pmod(F.xxhash64("window"), F.lit(n_shards))
        return [
            spark.sparkContext.broadcast(
                _build_automaton(patterns.where(shard == shard_id).collect())
            )
            for shard_id in range(n_shards)
        ]


def _build_automaton(
    patterns: list[tuple[str, list[str]]],
) -> ahocorasick.Automaton | None:
    """Build an automaton with one character per UTF-8 byte; return None if `patterns` is empty."""
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in patterns:
        pattern = f" {ngram} ".encode().decode("latin-1")
        automaton.add_word(pattern, (ngram.count(" ") + 1, tuple(item_ids)))
    automaton.make_automaton()
    return automaton if patterns else None


def _scan(texts: DataFrame, automaton: Broadcast) -> DataFrame:
    def match_batch(batch: pa.Array) -> list[pa.Array]:
        matches = [
            _find_matches(automaton.value, text)
            for text in batch.cast("binary").to_pylist()
        ]
        return pa.array(matches, pa.struct(_MATCH_SCHEMA)).flatten()

    schema = from_arrow_schema(_MATCH_SCHEMA).toDDL()
    output_cols = {name: F.col(name) for name in _MATCH_SCHEMA.names}
    return with_text_analysis(
        texts, text_or_empty(), match_batch, schema, **output_cols
    )


def _scan_in_stages(texts: DataFrame, automata: list[Broadcast]) -> DataFrame:
    """Run `_scan` in a separate stage for each automaton and merge the matches by row key."""
    keyed_texts = select_keyed_texts(texts)
    scans = [
        materialize(_scan(keyed_texts, automaton).drop("text"))
        for automaton in automata
    ]
    agg_exprs = [
        F.flatten(F.collect_set(name)).alias(name) for name in _MATCH_SCHEMA.names[1:]
    ]
    merged_matches = (
        reduce(DataFrame.union, scans).groupBy(*ROW_KEY, "n_words").agg(*agg_exprs)
    )
    return join_results(texts, merged_matches)


def _find_matches(
    automaton: ahocorasick.Automaton | None, text: bytes
) -> tuple[int, list, list, list]:
    """Return the word count and the word spans, code point spans and item IDs of all matches."""
    translated = np.frombuffer(
        b" " + text.translate(_NORMALIZATION_TABLE) + b" ", np.uint8
    )
    in_word = translated != _SPACE
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    n_words = np.count_nonzero(keep_mask) - np.count_nonzero(in_word)
    keep_mask[0] = True
    normalized = translated[keep_mask]
    matches = list(automaton.iter(str(normalized, "latin-1"))) if automaton else []
    if not matches:
        return n_words, [], [], []

    match_ends, payloads = zip(*matches)
    ngram_sizes, item_ids = zip(*payloads)
    span_ends = np.searchsorted(np.flatnonzero(normalized == _SPACE), match_ends)
    span_starts = span_ends - ngram_sizes
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    code_point_offsets = arrays.sizes_to_offsets(
        np.frombuffer(text, np.uint8) >> 6 != 0b10
    )
    word_starts, word_ends = code_point_offsets[word_boundaries].reshape(-1, 2).T
    return (
        n_words,
        list(zip(span_starts.tolist(), span_ends.tolist())),
        list(zip(word_starts[span_starts].tolist(), word_ends[span_ends - 1].tolist())),
        list(set().union(*item_ids)),
    )

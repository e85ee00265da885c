"""Detect benchmark contamination in a corpus with a map-side Wu-Manber search.

Tokenization lowercases A-Z and splits on non-alphanumeric ASCII characters. The corpus is never
shuffled: the search index for each size-bounded benchmark shard is sent to the scan tasks.
"""

import math
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
    zip_with,
)

from furrowcast.llm import batches
from furrowcast.llm.frames import (
    document_key,
    join_by_document,
    let,
    named_struct,
    store,
    text_or_empty,
    with_fields,
)
from furrowcast.llm.wu_manber import WuManber

WINDOW_WORDS = 10
PASS_BYTES = 8 << 20

_WORD_BYTES = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()


class BenchmarkIndex:
    """Search index over the word n-grams of a set of benchmark items."""

    def __init__(self, items: pa.Table, window_words: int):
        ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        tokenized = batches.split_words(items["text"].combine_chunks(), _WORD_BYTES)
        words = tokenized.values.dictionary_encode()
        self._item_ids = ids.dictionary
        self._vocabulary = words.dictionary

        offsets = tokenized.offsets.to_numpy()
        n_words = np.diff(offsets)
        lengths = np.minimum(n_words, window_words)
        # Use one table per pattern length so short items don't reduce the others' shift distances.
        self._tables = []
        for length in np.unique(lengths[lengths > 0]):
            rows, starts = batches.expand_runs(
                np.where(lengths == length, n_words - length + 1, 0)
            )
            all_windows = np.lib.stride_tricks.sliding_window_view(
                words.indices, length
            )
            windows = all_windows[offsets[rows] + starts]
            pattern_ids = (
                batches.rows_to_binary(windows).dictionary_encode().indices.to_numpy()
            )
            pairs = batches.sorted_distinct(
                _pack_pairs(pattern_ids, ids.indices.to_numpy()[rows])
            )
            matcher = WuManber(windows[batches.representative_indices(pattern_ids)])
            item_idx = pa.array(pairs.astype(np.int32))
            self._tables.append(
                (matcher, batches.lists_by_owner(pairs >> 32, item_idx, len(rows)))
            )

    def hits(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, matched word positions and matched item ids for each text."""
        tokenized = batches.split_words(texts, _WORD_BYTES)
        offsets = tokenized.offsets.to_numpy()
        word_ids = (
            pc.index_in(tokenized.values, self._vocabulary).fill_null(-1).to_numpy()
        )
        is_hit = np.zeros(len(word_ids), bool)
        text_item_pairs = [np.empty(0, np.int64)]
        for matcher, items_by_pattern in self._tables:
            starts, patterns = matcher.search(word_ids)
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + matcher.length <= offsets[text_idx + 1]
            for i in range(matcher.length):
                is_hit[starts[in_bounds] + i] = True
            matches = batches.sorted_distinct(
                _pack_pairs(text_idx[in_bounds], patterns[in_bounds])
            )
            items = items_by_pattern.take(matches.astype(np.int32))
            text_idx = (matches >> 32)[items.value_parent_indices().to_numpy()]
            text_item_pairs.append(_pack_pairs(text_idx, items.flatten().to_numpy()))

        hit_idx = np.flatnonzero(is_hit)
        text_idx = np.searchsorted(offsets, hit_idx, "right") - 1
        positions = pa.array((hit_idx - offsets[text_idx]).astype(np.int32))
        distinct_pairs = batches.sorted_distinct(np.concatenate(text_item_pairs))
        item_ids = self._item_ids.take(distinct_pairs.astype(np.int32))
        fields = {
            "n_words": np.diff(offsets).astype(np.int64),
            "hit_words": batches.lists_by_owner(text_idx, positions, len(texts)),
            "item_ids": batches.lists_by_owner(
                distinct_pairs >> 32, item_ids, len(texts)
            ),
        }
        return pa.record_batch(fields).to_struct_array()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans`, sorted `item_ids` and `contaminated` to `docs`.

    `benchmark` has the columns `item_id` and `text`. Each item is split into sliding windows of
    `window_words` words; a shorter item forms a single window. A document word is a hit if it falls
    within a matching window. `hit_spans` lists the runs of consecutive hits as zero-based ranges
    with an exclusive `stop`.

    Null texts and texts without words never match. Benchmark rows with the same id, including null,
    count as one item. A benchmark larger than `pass_bytes` is searched in multiple passes over the
    corpus, so at most about `pass_bytes` of it is in memory at a time. Texts are never truncated.
    """
    if window_words < 1:
        raise ValueError(f"A window needs at least one word, got {window_words}")
    items = benchmark.select("item_id", "text").filter(col("text") != "").distinct()
    n_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_passes = math.ceil(n_bytes / pass_bytes)
    search_passes = _build_search_passes(docs["text"], items, n_passes, window_words)
    hits = next(search_passes)
    if n_passes == 1:
        return with_fields(docs, let(hits, _overlap_report))

    remaining_hits = _hits_by_document(docs, search_passes)

    def merge_hits(doc_hits: Column) -> Column:
        for name in ("hit_words", "item_ids"):
            merged = array_union(
                doc_hits[name], coalesce(remaining_hits[name], array())
            )
            doc_hits = doc_hits.withField(name, sort_array(merged))
        return doc_hits

    report = let(let(hits, merge_hits), _overlap_report)
    return with_fields(docs, report, join_by_document(docs, remaining_hits, "left"))


def _build_search_passes(
    text: Column, items: DataFrame, n_passes: int, window_words: int
) -> Iterator[Column]:
    """Hash-partition `items` into shards and yield a column of each shard's hits in `text`."""
    id_type = items.schema["item_id"].dataType.simpleString()
    hits_schema = f"n_words long, hit_words array<int>, item_ids array<{id_type}>"
    shard = pmod(xxhash64("item_id", "text"), lit(n_passes))
    for shard_id in range(n_passes):
        index = BenchmarkIndex(items.filter(shard == shard_id).toArrow(), window_words)
        yield batches.text_udf(index.hits, hits_schema)(text_or_empty(text))


def _hits_by_document(docs: DataFrame, search_passes: Iterator[Column]) -> DataFrame:
    """Run each pass separately and aggregate hits by document, omitting documents with no hits."""
    pass_results = []
    for hits in search_passes:
        doc_hits = docs.select(document_key(docs).alias("key"), inline(array(hits)))
        pass_results.append(
            store(doc_hits.filter(size("hit_words") > 0), "benchmark-hits")
        )
    agg_exprs = [
        flatten(collect_set(name)).alias(name) for name in ("hit_words", "item_ids")
    ]
    grouped = reduce(DataFrame.union, pass_results).groupBy("key.doc", "key.variant")
    return store(grouped.agg(*agg_exprs), "benchmark-hits")


def _overlap_report(hits: Column) -> Column:
    positions = hits["hit_words"]

    def find_span_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda x, i: ~get(positions, i + step).eqNullSafe(x + step)
        )

    return named_struct(
        n_words=hits["n_words"],
        n_hit=size(positions).cast("long"),
        hit_spans=zip_with(
            find_span_boundaries(-1),
            find_span_boundaries(1),
            lambda first, last: named_struct(start=first, stop=last + 1),
        ),
        item_ids=sort_array(hits["item_ids"]),
        contaminated=size(positions) > 0,
    )


def _pack_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack pairs of 32-bit integers into int64 values that sort by `high`, then `low`."""
    return high.astype(np.int64) << 32 | low

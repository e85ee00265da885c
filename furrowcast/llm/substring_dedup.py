"""Exact substring deduplication across documents, using suffix arrays over a prefix-free parse.

The corpus is partitioned into blocks of bounded size and processed in three stages:

1. Parse each block and count its triggers. A phrase whose closing trigger occurs only once cannot
   start a duplicate, so most of the text is never sorted.
2. Shuffle the remaining phrases by closing trigger. Each task builds suffix arrays for its
   partition of the dictionary and the parse, combines them into corpus suffix order and finds
   duplicates by comparing adjacent suffixes. Hashes are only used for partitioning; matches are
   determined by comparing bytes.
3. Merge the duplicates into spans and remove them from their documents.

Duplicates within a block are resolved before the shuffle, and phrases with a hot trigger are
partitioned by individual suffix, so frequent passages do not cause data skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
    zip_with,
)

from furrowcast.llm import batches
from furrowcast.llm.frames import (
    MAX_ID,
    document_key,
    join_by_document,
    let,
    named_struct,
    store,
    text_or_empty,
    with_fields,
)
from furrowcast.llm.prefix_free import Parser, Phrases, padded_rows, substring_hashes
from furrowcast.workers import freeze_imports

MIN_LENGTH = 50

_COUNTS_SCHEMA = "shard long, block long, codes binary, counts binary"
_SHARED_SCHEMA = "shard long, block long, codes binary, crowded binary"
_OCCURRENCES_SCHEMA = (
    "doc long, variant int, start long, stop long, key long, lead long, context binary"
)
_REPEATS_SCHEMA = "doc long, variant int, start long, stop long"
_BLOCKS_PER_SHARD = 4
_PIECES_PER_BLOCK = 16
_HOT_PHRASES_PER_BATCH = 20_000


@dataclass(frozen=True)
class PartitionSettings:
    """Settings that control how the work is partitioned. They do not affect the result.

    A task parses about `block_bytes` at a time. A trigger with more than `crowded_from`
    occurrences is treated as a hot key and partitioned by suffix. Phrases are shuffled in `waves`
    sequential passes, each of which scans the corpus but needs only its share of scratch disk.
    """

    block_bytes: int = 2 << 20
    crowded_from: int = 20_000
    waves: int = 2


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    settings: PartitionSettings = PartitionSettings(),
) -> DataFrame:
    """Remove every `min_length`-byte substring that also occurs in a document with a smaller ID.

    Matching uses the original UTF-8 text of every document; repeats within a single ID are kept.
    Adds `n_bytes` (the size before removal), the maximal `removed_spans` (byte offsets with an
    exclusive `stop`) and `kept_bytes`. The new `text` is `kept_bytes` without any character split
    by a span boundary. A null text counts as zero bytes and stays null.
    """
    grouped = repeated_spans(docs, min_length, settings).groupBy("doc", "variant")
    sorted_spans = sort_array(collect_list(struct("start", "stop")))
    doc_spans = store(grouped.agg(sorted_spans.alias("spans")), "repeated-spans")
    deduplicated = _remove_spans(docs["text"], coalesce(doc_spans["spans"], array()))
    return with_fields(docs, deduplicated, join_by_document(docs, doc_spans, "left"))


def repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    settings: PartitionSettings = PartitionSettings(),
) -> DataFrame:
    """Return the maximal byte spans (doc, variant, start, stop) to remove, keyed by `document_key`."""
    parser = Parser(min_length)
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_blocks = math.ceil(n_bytes / settings.block_bytes)
    search = _RepeatSearch(
        parser, math.ceil(n_blocks / _BLOCKS_PER_SHARD), settings.crowded_from
    )
    chunk_bytes = math.ceil(settings.block_bytes / _PIECES_PER_BLOCK)
    blocks = _pieces(docs, min_length, chunk_bytes, n_blocks).groupBy("block")

    counts = blocks.applyInArrow(
        lambda chunks: search.count_triggers(chunks), _COUNTS_SCHEMA
    )
    filtered = counts.groupBy("shard").applyInArrow(
        lambda rows: search.keep_shared(rows), _SHARED_SCHEMA
    )
    shared_triggers = store(filtered, "shared-triggers")

    wave_results = []
    n_waves = min(settings.waves, search.n_shards)
    for wave in range(n_waves):
        triggers = shared_triggers.filter(col("shard") % n_waves == wave).groupBy(
            "block"
        )
        occurrences = blocks.cogroup(triggers).applyInArrow(
            lambda chunks, block_triggers: search.occurrences(chunks, block_triggers),
            _OCCURRENCES_SCHEMA,
        )
        partitioned = occurrences.repartition("key").sortWithinPartitions("key", "doc")
        wave_results.append(
            store(partitioned.mapInArrow(search.repeats, _REPEATS_SCHEMA), "repeats")
        )
    return _merged(reduce(DataFrame.union, wave_results))


def _pieces(
    docs: DataFrame, min_length: int, chunk_bytes: int, n_blocks: int
) -> DataFrame:
    """Split texts into overlapping chunks so that each `min_length`-byte window is in exactly one."""
    texts = docs.select(
        document_key(docs).alias("key"), col("text").cast("binary").alias("all")
    )
    starts = sequence(lit(0), length("all") - min_length, lit(chunk_bytes))
    return (
        texts.filter(length("all") >= min_length)
        .select("key.*", "all", explode(starts).alias("offset"))
        .select(
            pmod(xxhash64("doc", "variant", "offset"), lit(n_blocks)).alias("block"),
            "doc",
            "variant",
            "offset",
            substring("all", col("offset") + 1, chunk_bytes + min_length - 1).alias(
                "bytes"
            ),
        )
        .repartition("block")
        .distinct()
    )


class _ParsedBlock:
    """A block's text chunks, parsed into phrases."""

    def __init__(self, chunks: pa.Table, parser: Parser):
        self._pieces, self._parser = chunks, parser
        self.data, self._offsets = batches.byte_view(chunks["bytes"].combine_chunks())
        self.phrases = parser.parse(self.data, self._offsets)

    def rows(self, phrases: Phrases, keys: np.ndarray) -> pa.Table:
        """Build one occurrence row per phrase, with a null context for known duplicates."""
        chunk_idx = np.searchsorted(self._offsets, phrases.start, "right") - 1
        doc_ids = self._pieces["doc"].to_numpy()[chunk_idx]
        start = (
            phrases.start
            - self._offsets[chunk_idx]
            + self._pieces["offset"].to_numpy()[chunk_idx]
        )
        lengths = self._parser.context_bytes(phrases)
        contexts = padded_rows(self.data, phrases.start, lengths)
        unpadded = contexts[np.arange(contexts.shape[1]) < lengths[:, None]]
        encoded = batches.to_binary_array(
            unpadded, batches.counts_to_offsets(lengths)
        ).dictionary_encode()
        context_ids = encoded.indices.to_numpy()
        is_duplicate = doc_ids > _min_doc_per_group(context_ids, doc_ids)[context_ids]
        columns = {
            "doc": doc_ids,
            "variant": self._pieces["variant"].to_numpy()[chunk_idx],
            "start": start,
            "stop": start + lengths,
            "key": np.where(is_duplicate, keys ^ doc_ids ^ start << 32, keys),
            "lead": phrases.trigger - phrases.start,
            "context": encoded.dictionary.take(
                pa.array(context_ids, mask=is_duplicate)
            ),
        }
        return pa.table(columns)


@dataclass(frozen=True)
class _RepeatSearch:
    """Executor-side duplicate search. A trigger is keyed by its shard and a 32-bit code within it."""

    parser: Parser
    n_shards: int
    crowded_from: int

    def count_triggers(self, chunks: pa.Table) -> pa.Table:
        """Count each trigger in a block and pack the counts into one row per shard."""
        freeze_imports()
        keys, counts = np.unique(
            self._keys(_ParsedBlock(chunks, self.parser)), return_counts=True
        )
        shards, packed = _packed(
            keys >> 32, keys.astype(np.uint32), counts.astype(np.uint32)
        )
        block = np.full(len(shards), chunks["block"][0].as_py())
        return pa.table([shards, block, *packed], ["shard", "block", "codes", "counts"])

    def keep_shared(self, rows: pa.Table) -> pa.Table:
        """Return a shard's triggers that occur more than once, packed into one row per block."""
        freeze_imports()
        row_idx, codes = _unpack_values(rows["codes"], np.uint32)
        trigger_ids = pa.array(codes).dictionary_encode().indices.to_numpy()
        totals = np.bincount(trigger_ids, _unpack_values(rows["counts"], np.uint32)[1])[
            trigger_ids
        ]
        is_shared = totals > 1
        block_ids = rows["block"].to_numpy()[row_idx[is_shared]]
        blocks, packed = _packed(
            block_ids, codes[is_shared], totals[is_shared] > self.crowded_from
        )
        shard = np.full(len(blocks), rows["shard"][0].as_py())
        return pa.table(
            [shard, blocks, *packed], ["shard", "block", "codes", "crowded"]
        )

    def occurrences(self, chunks: pa.Table, triggers: pa.Table) -> pa.Table:
        """Return occurrence rows for the block's phrases whose closing trigger is in `triggers`."""
        freeze_imports()
        block = _ParsedBlock(chunks, self.parser)
        row_idx, codes = _unpack_values(triggers["codes"], np.uint32)
        shared_keys = triggers["shard"].to_numpy()[row_idx] << 32 | codes
        is_hot = _unpack_values(triggers["crowded"], np.bool)[1]
        keys = self._keys(block)

        is_regular = _is_in(keys, shared_keys[~is_hot])
        tables = [block.rows(block.phrases.take(is_regular), keys[is_regular])]
        hot_idx = np.flatnonzero(_is_in(keys, shared_keys[is_hot]))
        hot_idx = hot_idx[np.argsort(keys[hot_idx])]
        for start in range(0, len(hot_idx), _HOT_PHRASES_PER_BATCH):
            batch_idx = hot_idx[start : start + _HOT_PHRASES_PER_BATCH]
            tables += self._by_suffix(
                block, block.phrases.take(batch_idx), keys[batch_idx]
            )
        return pa.concat_tables(tables)

    def repeats(
        self, occurrences: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each occurrence's duplicate span, if any. Input must be sorted by key and document.

        A row's result depends only on earlier rows, so the only state carried between batches is
        the distinct contexts of the last key.
        """
        freeze_imports()
        carryover: list[pa.RecordBatch] = []
        for batch in occurrences:
            is_duplicate = batch["context"].is_null().to_numpy(zero_copy_only=False)
            yield batch.select(["doc", "variant", "start", "stop"]).filter(is_duplicate)
            if not is_duplicate.all():
                rows = pa.concat_batches([*carryover, batch.filter(~is_duplicate)])
                spans, first_rows = self._repeated_stretches(rows)
                new_spans = spans[sum(map(len, carryover)) :]
                yield new_spans.filter(
                    new_spans["start"].to_numpy() < new_spans["stop"].to_numpy()
                )
                carryover = [
                    first_rows.filter(
                        first_rows["key"].to_numpy() == rows["key"][-1].as_py()
                    )
                ]

    def _repeated_stretches(
        self, rows: pa.RecordBatch
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Return each row's duplicate span (possibly empty) and the first row of each context."""
        encoded = rows["context"].dictionary_encode()
        context_ids = encoded.indices.to_numpy()
        doc_ids = rows["doc"].to_numpy()
        first_doc = _min_doc_per_group(context_ids, doc_ids)
        is_duplicate = doc_ids > first_doc[context_ids]
        first_rows = rows.filter(~is_duplicate).take(
            batches.representative_indices(context_ids[~is_duplicate])
        )

        data, offsets = batches.byte_view(encoded.dictionary)
        starts, lengths = offsets[:-1], np.diff(offsets)
        n_suffixes = lengths - self.parser.min_length + 1
        phrases = Phrases(starts, starts + first_rows["lead"].to_numpy(), n_suffixes)
        order = self.parser.suffix_order(data, phrases)
        run_ids = np.cumsum(~order.repeats) - 1
        is_repeat = (
            first_doc[order.phrase]
            > _min_doc_per_group(run_ids, first_doc[order.phrase])[run_ids]
        )

        # A phrase's suffixes start less than `min_length` apart, so their matches form a single span.
        span_start = lengths.copy()
        span_stop = np.zeros_like(lengths)
        np.minimum.at(span_start, order.phrase[is_repeat], order.offset[is_repeat])
        np.maximum.at(
            span_stop,
            order.phrase[is_repeat],
            order.offset[is_repeat] + self.parser.min_length,
        )
        start = rows["start"].to_numpy()
        spans = {
            "doc": doc_ids,
            "variant": rows["variant"],
            "start": start + np.where(is_duplicate, 0, span_start[context_ids]),
            "stop": start
            + np.where(is_duplicate, lengths[context_ids], span_stop[context_ids]),
        }
        return pa.record_batch(spans), first_rows

    def _by_suffix(
        self, block: _ParsedBlock, phrases: Phrases, keys: np.ndarray
    ) -> list[pa.Table]:
        """Return rows for duplicate phrases, and for each suffix of the rest keyed by its own hash."""
        phrase_rows = block.rows(phrases, keys)
        is_duplicate = phrase_rows["context"].is_null().to_numpy()
        phrase_idx, offset = batches.expand_runs(
            np.where(is_duplicate, 0, phrases.n_suffixes)
        )
        starts = phrases.start[phrase_idx] + offset
        suffix_keys = substring_hashes(block.data, starts, self.parser.min_length).view(
            np.int64
        )
        suffixes = Phrases(starts, phrases.trigger[phrase_idx], np.ones_like(starts))
        return [phrase_rows.filter(is_duplicate), block.rows(suffixes, suffix_keys)]

    def _keys(self, block: _ParsedBlock) -> np.ndarray:
        hashes = substring_hashes(
            block.data, block.phrases.trigger, self.parser.trigger_bytes
        )
        return (hashes % np.uint64(self.n_shards << 32)).view(np.int64)


def _min_doc_per_group(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the minimum document ID in each group."""
    min_doc_ids = np.full(group_ids.max(initial=-1) + 1, MAX_ID)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return min_doc_ids


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _packed(
    keys: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, list[pa.Array]]:
    """Group consecutive equal keys, returning each run's key and one binary value per column."""
    starts = batches.run_starts(keys)
    offsets = np.append(starts, len(keys))
    return keys[starts], [
        batches.to_binary_array(values, offsets * values.itemsize) for values in columns
    ]


def _unpack_values(
    packed: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into parallel arrays of source row indices and values."""
    data, offsets = batches.byte_view(packed.combine_chunks())
    values = data.view(dtype)
    return (
        np.repeat(np.arange(len(packed)), np.diff(offsets) // values.itemsize),
        values,
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc", "variant").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_gaps = count_if("after_gap").over(
        doc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.withColumn("after_gap", col("start") > prev_max_stop)
        .withColumn("span", n_gaps)
        .groupBy("doc", "variant", "span")
        .agg(
            F.min("start").cast("int").alias("start"),
            F.max("stop").cast("int").alias("stop"),
        )
        .drop("span")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    text_bytes = text_or_empty(text).cast("binary")
    # Casts between binary and string preserve the bytes, so a string function can join the segments.
    kept_ranges = zip_with(
        array_prepend(spans["stop"], 0),
        array_append(spans["start"], octet_length(text_or_empty(text))),
        lambda start, stop: named_struct(start=start + 1, length=stop - start),
    )

    def extract_segments(data: Column) -> Column:
        return transform(
            kept_ranges,
            lambda bounds: substring(data, bounds["start"], bounds["length"]).cast(
                "string"
            ),
        )

    def trim_partial_characters(segment: Column) -> Column:
        trimmed = btrim(make_valid_utf8(segment), lit("\N{REPLACEMENT CHARACTER}"))
        return coalesce(try_validate_utf8(segment), trimmed)

    def build_result(segments: Column) -> Column:
        return named_struct(
            text=when(
                text.isNotNull(),
                array_join(transform(segments, trim_partial_characters), ""),
            ),
            n_bytes=octet_length(text_or_empty(text)).cast("long"),
            removed_spans=spans,
            kept_bytes=array_join(segments, "").cast("binary"),
        )

    return let(let(text_bytes, extract_segments), build_result)

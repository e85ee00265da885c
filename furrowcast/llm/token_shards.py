"""Write and read a corpus as binary token shards stored in training order.

Documents are tokenized, concatenated and split into fixed-length sequences. A keyed Feistel
permutation assigns each sequence a slot, and each range of slots is written as one shard. Slots
have a fixed stride, so a trainer can read the files sequentially and resume from any slot.

A complete output directory contains `shard-NNNNNN.bin` files, a Parquet `index` of document
locations, and `manifest.json`, which is written last.
"""

import json
import math
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    least,
    length,
    lit,
    rank,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from furrowcast.columns import DEFAULT_SEED
from furrowcast.functions.expressions import array_constant
from furrowcast.llm.batches import (
    byte_view,
    to_binary_array,
    counts_to_offsets,
    run_starts,
)
from furrowcast.llm.feistel import permute_index
from furrowcast.llm.frames import let, named_struct, shuffles_released, store
from furrowcast.llm.tokenizing import Tokenizer
from furrowcast.sources.files import (
    exists,
    join_path,
    qualify_path,
    read_json,
    write_json,
)
from furrowcast.sources.tables import read_if_present, get_shuffle_task_count

SEQUENCE_LENGTH = 2048
SHARD_SEQUENCES = 8192
MANIFEST = "manifest.json"
INDEX_SCHEMA = "slot long, sequence long, position long, n_tokens long, doc_id long"

# Duplicates of a document are spread across passes ("laps") over the corpus to keep them apart.
_LAPS = 8
_MAX_BUCKET_BITS = 16
_SLOTS_PER_READ = 256


@dataclass(frozen=True)
class Manifest:
    """Metadata required to read a directory of shards."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    vocabulary_sha256: str
    key: str

    @property
    def n_sequences(self) -> int:
        """The number of slots. The last sequence of the corpus is padded with `end_id`."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files; all but the last are full."""
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_token_shards(
    docs: DataFrame,
    tokenizer: Tokenizer,
    shard_dir: str,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_sequences: int = SHARD_SEQUENCES,
    key: str | int = DEFAULT_SEED,
    waves: int = 4,
) -> Manifest:
    """Write token shards to a new directory, which must be accessible to all executors.

    The output depends only on the rows and `key`, not on row order or partitioning, so task
    retries are idempotent. Null and empty texts are skipped, duplicate rows are all written, and
    empty input produces a manifest with no shards. Shards are shuffled in up to `waves` sequential
    passes, each of which needs only its share of scratch disk.
    """
    spark = docs.sparkSession
    if min(sequence_length, shard_sequences, waves) < 1:
        raise ValueError(
            "The sequence length, the shard size and the waves must be at least 1"
        )
    if exists(spark, shard_dir):
        raise FileExistsError(
            f"{shard_dir} exists already; shards are written to a new folder"
        )
    shard_dir = qualify_path(spark, shard_dir)
    stream, n_tokens = _token_stream(docs, tokenizer)
    manifest = Manifest(
        n_tokens,
        sequence_length,
        shard_sequences,
        tokenizer.dtype.str,
        tokenizer.end_id,
        tokenizer.sha256,
        str(key),
    )
    segments = _pieces(stream, manifest)
    shard = call_function("div", col("slot"), lit(shard_sequences))
    shards_per_wave = max(
        math.ceil(manifest.n_shards / waves), spark.sparkContext.defaultParallelism
    )
    for first_shard in range(0, manifest.n_shards, shards_per_wave):
        n_partitions = min(shards_per_wave, manifest.n_shards - first_shard)
        index = (
            segments.filter(shard.between(first_shard, first_shard + n_partitions - 1))
            .repartitionById(n_partitions, (shard - first_shard).cast("int"))
            .sortWithinPartitions("slot", "position")
            .mapInArrow(
                lambda batches: _write_shard(batches, shard_dir, manifest), INDEX_SCHEMA
            )
        )
        with shuffles_released(spark):
            index.write.parquet(
                join_path(shard_dir, "index", f"first_shard={first_shard}")
            )
    write_json(spark, asdict(manifest), join_path(shard_dir, MANIFEST))
    return manifest


def read_sequences(
    spark: SparkSession, shard_dir: str, first_slot: int = 0
) -> DataFrame:
    """Read sequences from the shards, starting at `first_slot`.

    Returns slot, shard, byte_offset, sequence (the index before permutation), n_tokens (excluding
    padding), doc_ids (in order), doc_starts (each document's start position) and token_bytes.
    """
    manifest = Manifest(
        **read_json(spark, join_path(shard_dir, MANIFEST), "finished set of shards")
    )
    shard_dir = qualify_path(spark, shard_dir)

    @arrow_udf("binary")
    def read_token_bytes(slots: pa.Array) -> pa.Array:
        shards, slot_offsets = np.divmod(slots.to_numpy(), manifest.shard_sequences)
        # Coalesce consecutive slots in the same shard into a single read.
        starts = np.union1d(
            run_starts(shards), run_starts(slot_offsets - np.arange(len(slots)))
        )
        buffer = bytearray()
        for start, stop in pairwise([*starts.tolist(), len(slots)]):
            fs, path = _shard_file(shard_dir, shards[start])
            with fs.open_input_file(path) as file:
                file.seek(int(slot_offsets[start]) * manifest.stride)
                buffer += file.read((stop - start) * manifest.stride)
        if len(buffer) != len(slots) * manifest.stride:
            raise EOFError(f"A shard in {shard_dir} is shorter than its index says")
        return to_binary_array(buffer, np.arange(len(slots) + 1) * manifest.stride)

    slot = col("slot")
    segments = sort_array(collect_list(struct("position", "doc_id")))
    return (
        read_if_present(spark, join_path(shard_dir, "index"), INDEX_SCHEMA)
        .filter(slot >= first_slot)
        .withColumn("shard", call_function("div", slot, lit(manifest.shard_sequences)))
        .withColumn("run", call_function("div", slot, lit(_SLOTS_PER_READ)))
        .repartition(max(manifest.n_shards, get_shuffle_task_count(spark)), "run")
        .groupBy("run", "shard", "slot", "sequence")
        .agg(F.sum("n_tokens").alias("n_tokens"), segments.alias("pieces"))
        .sortWithinPartitions("slot")
        .select(
            "slot",
            "shard",
            (slot % manifest.shard_sequences * manifest.stride).alias("byte_offset"),
            "sequence",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.position").alias("doc_starts"),
            read_token_bytes(slot).alias("token_bytes"),
        )
    )


def iter_sequences(shard_dir: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield each sequence's token IDs starting at `first_slot`, for trainers that do not use Spark."""
    fs, path = _resolve_filesystem(join_path(shard_dir, MANIFEST))
    with fs.open_input_stream(path) as file:
        manifest = Manifest(**json.load(file))
    first_shard, slot_offset = divmod(
        min(first_slot, manifest.n_sequences), manifest.shard_sequences
    )
    for shard in range(first_shard, manifest.n_shards):
        fs, path = _shard_file(shard_dir, shard)
        with fs.open_input_file(path) as file:
            file.seek(slot_offset * manifest.stride if shard == first_shard else 0)
            while data := file.read(_SLOTS_PER_READ * manifest.stride):
                yield from np.frombuffer(data, manifest.dtype).reshape(
                    -1, manifest.sequence_length
                )


def _token_stream(docs: DataFrame, tokenizer: Tokenizer) -> tuple[DataFrame, int]:
    """Return each document's `tokens` and `start` offset in the token stream, plus the stream length.

    The stream is ordered by hash. The leading hash bits define evenly sized buckets whose prefix
    sums are computed in parallel; only a bounded number of totals is collected to the driver.
    """
    bucket_bits = min(
        _MAX_BUCKET_BITS, (8 * get_shuffle_task_count(docs.sparkSession)).bit_length()
    )
    bucket_window = Window.partitionBy("bucket").orderBy("hash", "doc_id")
    lap_window = Window.partitionBy("bucket", "lap").orderBy("hash", "doc_id")
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    n_tokens = col("n_tokens")
    tokenized = (
        docs.filter(col("text") != "")
        .select(
            col("doc_id").cast("long").alias("doc_id"),
            xxhash64(col("doc_id").cast("long"), "text").alias("hash"),
            tokenizer.token_bytes(col("text")).alias("tokens"),
        )
        .withColumn("bucket", shiftright("hash", 64 - bucket_bits))
        .withColumn(
            "lap",
            (row_number().over(bucket_window) - rank().over(bucket_window)) % _LAPS,
        )
        .withColumn(
            "n_tokens", (length("tokens") / tokenizer.dtype.itemsize).cast("long")
        )
        .withColumn(
            "start",
            F.sum(n_tokens).over(lap_window.rowsBetween(*cumulative_frame)) - n_tokens,
        )
    )
    materialized = store(tokenized.drop("hash"), "tokens")

    group_id = col("lap") * 2**bucket_bits + col("bucket") + 2 ** (bucket_bits - 1)
    totals = materialized.groupBy(group_id).agg(F.sum(n_tokens)).toArrow()
    sizes = np.zeros(_LAPS << bucket_bits, np.int64)
    sizes[totals[0].to_numpy()] = totals[1].to_numpy()
    *group_offsets, total_tokens = counts_to_offsets(sizes).tolist()
    start = array_constant(group_offsets, "array<long>")[group_id.cast("int")] + col(
        "start"
    )
    return (
        materialized.select("doc_id", "tokens", "n_tokens", start.alias("start")),
        total_tokens,
    )


def _pieces(stream: DataFrame, manifest: Manifest) -> DataFrame:
    """Split documents at sequence boundaries, returning each segment's index columns and tokens."""
    seq_len = manifest.sequence_length
    itemsize = np.dtype(manifest.dtype).itemsize
    start = col("start")
    stop = col("start") + col("n_tokens")
    seq_ids = sequence(
        *[call_function("div", offset, lit(seq_len)) for offset in (start, stop - 1)]
    )
    padding = lit(
        np.full(-manifest.n_tokens % seq_len, manifest.end_id, manifest.dtype).tobytes()
    )

    def build_segment(tokens: Column, seq_id: Column) -> Column:
        seq_start = seq_id * seq_len
        lower = greatest(start, seq_start)
        upper = least(stop, seq_start + seq_len)
        byte_pos = ((lower - start) * itemsize).cast("int")
        n_bytes = ((upper - lower) * itemsize).cast("int")
        segment = substring(tokens, byte_pos + 1, n_bytes)
        return named_struct(
            slot=permute_index(seq_id, manifest.n_sequences, manifest.key),
            sequence=seq_id,
            position=lower - seq_start,
            n_tokens=upper - lower,
            doc_id=col("doc_id"),
            tokens=when(upper == manifest.n_tokens, concat(segment, padding)).otherwise(
                segment
            ),
        )

    # Slice before exploding to avoid copying a long document into every output row.
    segments = let(
        col("tokens"),
        lambda tokens: transform(seq_ids, lambda i: build_segment(tokens, i)),
    )
    return stream.select(inline(segments))


def _write_shard(
    batches: Iterator[pa.RecordBatch], shard_dir: str, manifest: Manifest
) -> Iterator[pa.RecordBatch]:
    """Stream one shard's sorted segments to a temporary file, then rename it once complete."""
    first_batch = next(batches)
    fs, path = _shard_file(
        shard_dir, first_batch["slot"][0].as_py() // manifest.shard_sequences
    )
    temp_path = posixpath.join(posixpath.dirname(path), f"_attempt-{uuid.uuid4().hex}")
    fs.create_dir(posixpath.dirname(path))
    with fs.open_output_stream(temp_path) as file:
        for batch in chain([first_batch], batches):
            file.write(byte_view(batch["tokens"])[0])
            yield batch.drop_columns("tokens")
    fs.move(temp_path, path)


def _shard_file(shard_dir: str, shard: int) -> tuple[FileSystem, str]:
    return _resolve_filesystem(join_path(shard_dir, f"shard-{shard:06d}.bin"))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI or local path to an Arrow filesystem and path."""
    if uri.startswith("file:") or "://" not in uri:
        return LocalFileSystem(), posixpath.abspath(uri.removeprefix("file:"))
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))

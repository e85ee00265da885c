import base64
import json
import math
import os
import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers
import xxhash
from pyspark.sql.functions import col

from furrowcast.llm import queries
from furrowcast.llm.feistel import permute_index
from furrowcast.llm.token_shards import (
    iter_sequences,
    read_sequences,
    write_token_shards,
)
from furrowcast.llm.tokenizing import (
    SPLIT_PATTERN,
    JsonTokenizer,
    TiktokenTokenizer,
    Tokenizer,
)
from furrowcast.sources.tables import read_table
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import evaluate_expression

ROWS = [*[(n, generate_text(n, 5 + n)) for n in range(60)], *edge_case_rows()]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def plain(tokenizer):
    ranks = tokenizer.ranks()
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def folder(spark, tokenizer, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tokens") / "first run"
    write_token_shards(documents(spark, ROWS), tokenizer, str(folder), 128, 100)
    return folder


def decode_documents(sequences, encoding):
    """Unshuffle and decode `read_sequences` rows, returning a count of each document text."""
    ordered = sorted(sequences, key=lambda row: row.sequence)
    ids = np.concatenate(
        [np.frombuffer(row.token_bytes, "<u2")[: row.n_tokens] for row in ordered]
    )
    parts = np.split(ids, np.flatnonzero(ids == encoding.n_vocab) + 1)[:-1]
    return Counter(encoding.decode(part[:-1].tolist()) for part in parts)


def read_shard_bytes(folder):
    return [path.read_bytes() for path in sorted(folder.glob("shard-*.bin"))]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutation_is_bijective(spark, size):
    slots = spark.range(size).select(permute_index(col("id"), size, "key")).collect()
    assert sorted(row[0] for row in slots) == list(range(size))


def test_permutation_is_uncorrelated_key_dependent_and_supports_large_sizes(spark):
    columns = [
        permute_index(col("id"), size, key)
        for size, key in [(3000, 1), (3000, 2), (10**13, 1)]
    ]
    indices = np.array(spark.range(3000).select("id", *columns).collect())
    assert np.abs(np.corrcoef(indices.T) - np.eye(4)).max() < 0.08
    assert len(set(indices[:, 3])) == 3000 and 9 * 10**12 < indices[:, 3].max() < 10**13


def test_token_ids_match_reference_encoder(spark, tokenizer, plain):
    rng = np.random.default_rng(0)
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        " ",
        "!",
        "! !",
        "'s",
        "a",
        "é",
        "雨",
        "7",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choice(parts, n % 30)) for n in range(600)] + [
        "дождь идёт " * 4000,
        None,
    ]
    actual = evaluate_expression(
        spark, texts, "string", tokenizer.token_bytes(col("x"))
    )
    expected = [
        [*plain.encode_ordinary(text or ""), tokenizer.end_id] for text in texts
    ]
    assert [np.frombuffer(ids, "<u2").tolist() for ids in actual] == expected


def test_long_unbroken_texts_match_reference_encoder(spark, tokenizer, plain):
    words = generate_text("list", 8000).split()
    minified = json.dumps(
        [{"word": word, "n": len(word)} for word in words], separators=",:"
    )
    texts = ["\n".join(words), minified, "a" * 300_000, " " * 300_000, "雨é" * 50_000]
    texts += [
        f"a{chr(10) * length}{end}" for length in range(254, 261) for end in ("", "b")
    ]
    actual = evaluate_expression(
        spark, texts, "string", tokenizer.token_bytes(col("x"))
    )
    ids = [np.frombuffer(packed, "<u2")[:-1].tolist() for packed in actual]
    assert (
        ids == [*map(plain.encode_ordinary, texts)]
        and [*map(plain.decode, ids)] == texts
    )


def test_whitespace_run_exceeding_reference_encoder_limit_round_trips(
    spark, tokenizer, plain
):
    text = "a" + " \n" * 800_000 + "b"
    (packed,) = evaluate_expression(
        spark, [text], "string", tokenizer.token_bytes(col("x"))
    )
    assert plain.decode(np.frombuffer(packed, "<u2")[:-1].tolist()) == text


def test_large_vocabulary_uses_four_bytes_per_id(spark):
    lines = [
        b"%s %d" % (base64.b64encode(bytes([byte])), 70_000 + byte)
        for byte in range(256)
    ]
    (ids,) = evaluate_expression(
        spark,
        ["hi"],
        "string",
        TiktokenTokenizer(b"\n".join(lines)).token_bytes(col("x")),
    )
    assert np.frombuffer(ids, "<u4").tolist() == [70_104, 70_105, 70_256]


def load_reference_encoder(path):
    if path.suffix == ".model":
        return sentencepiece.SentencePieceProcessor(model_file=str(path)).encode
    model = tokenizers.Tokenizer.from_file(str(path))
    model.encode_special_tokens = True
    return lambda text: model.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("name", "end_id"),
    [
        ("byte_bpe_50k.json", 50_256),
        ("word_bpe_49k.json", 49_407),
        ("piece_bpe_32k.model", 2),
    ],
)
def test_shards_match_reference_encoder_for_other_vocabularies(
    spark, tmp_path, name, end_id
):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    folder = str(tmp_path / "shards")
    rows = [*edge_case_rows(), (1, "no <|endoftext|> or </s> ends this text")]
    manifest = write_token_shards(
        documents(spark, rows), Tokenizer.from_file(path), folder
    )
    assert (manifest.end_id, manifest.dtype) == (end_id, "<u2")

    ordered = sorted(
        read_sequences(spark, folder).collect(), key=lambda row: row.sequence
    )
    ids = np.frombuffer(b"".join(row.token_bytes for row in ordered), "<u2")[
        : manifest.n_tokens
    ]
    parts = np.split(ids, np.flatnonzero(ids == end_id) + 1)[:-1]
    encode = load_reference_encoder(path)
    expected = [[*encode(text), end_id] for _, text in rows if text]
    assert sorted(part.tolist() for part in parts) == sorted(expected)


def test_json_tokenizer_disables_truncation_and_adds_missing_end_token(spark):
    model = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "rain": 65_535}, "?")
    )
    model.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    model.enable_truncation(2)
    tokens = JsonTokenizer(model.to_str().encode()).token_bytes(col("x"))
    actual = evaluate_expression(spark, ["rain or rain", None], "string", tokens)
    expected = [[65_535, 0, 65_535, 65_536], [65_536]]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="must end in"):
        Tokenizer.from_file("words.txt")


def test_shards_store_all_documents_in_fixed_length_sequences(spark, folder, plain):
    sequences = sorted(read_sequences(spark, str(folder)).collect())
    assert decode_documents(sequences, plain) == Counter(
        text for _, text in ROWS if text
    )
    assert [row.slot for row in sequences] == sorted(row.sequence for row in sequences)
    assert {doc for row in sequences for doc in row.doc_ids} == {
        doc for doc, text in ROWS if text
    }
    shards = read_shard_bytes(folder)
    assert len(shards) > 4 and {len(data) for data in shards[:-1]} == {100 * 128 * 2}
    for row in sequences:
        assert (
            shards[row.shard][row.byte_offset : row.byte_offset + 256]
            == row.token_bytes
        )
        ids = np.frombuffer(row.token_bytes, "<u2")
        assert row.doc_starts == [
            0,
            *np.flatnonzero(ids[: row.n_tokens - 1] == plain.n_vocab) + 1,
        ]


def spark_hash(*parts: bytes) -> int:
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value - (value >> 63 << 64)


def reference_permuted_index(index, size, key):
    radix = math.isqrt(size - 1) + 1
    while True:
        for round_no in range(8):
            left, right = divmod(index, radix)
            digest = spark_hash(
                key.encode(), struct.pack("<i", round_no), struct.pack("<q", right)
            )
            index = right * radix + (left + digest) % radix
        if index < size:
            return index


def test_shard_order_and_bytes_match_reference_implementation(
    spark, tokenizer, plain, tmp_path
):
    rows = ROWS[:60]
    write_token_shards(
        documents(spark, rows), tokenizer, str(tmp_path / "s"), 32, 50, key="k"
    )
    ordered = sorted(
        rows, key=lambda row: spark_hash(struct.pack("<q", row[0]), row[1].encode())
    )
    ids = [
        n
        for _, text in ordered
        for n in [*plain.encode_ordinary(text), tokenizer.end_id]
    ]
    sequences = np.array(ids + [tokenizer.end_id] * (-len(ids) % 32), "<u2").reshape(
        -1, 32
    )
    slots = [
        reference_permuted_index(i, len(sequences), "k") for i in range(len(sequences))
    ]
    shuffled = sequences[np.argsort(slots)]
    expected = [
        shuffled[start : start + 50].tobytes() for start in range(0, len(shuffled), 50)
    ]
    assert read_shard_bytes(tmp_path / "s") == expected


def test_reading_resumes_at_any_slot(spark, folder):
    all_bytes = b"".join(read_shard_bytes(folder))
    for slot in (0, 99, 100, 257, 10**6):
        remaining = all_bytes[256 * slot :]
        assert (
            b"".join(ids.tobytes() for ids in iter_sequences(str(folder), slot))
            == remaining
        )
    resumed = sorted(read_sequences(spark, str(folder), 257).collect())
    assert b"".join(row.token_bytes for row in resumed) == all_bytes[256 * 257 :]


def test_shard_bytes_depend_on_key_but_not_on_partitioning(
    spark, tokenizer, folder, tmp_path
):
    docs = documents(spark, ROWS[::-1], 1)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "19")
    try:
        write_token_shards(docs, tokenizer, str(tmp_path / "same"), 128, 100, waves=1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    write_token_shards(
        docs, tokenizer, str(tmp_path / "other"), 128, 100, key="other", waves=1
    )
    assert (
        read_shard_bytes(tmp_path / "same")
        == read_shard_bytes(folder)
        != read_shard_bytes(tmp_path / "other")
    )


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(
    spark, tokenizer, tmp_path
):
    folder = str(tmp_path / "empty")
    assert write_token_shards(documents(spark, []), tokenizer, folder).n_shards == 0
    assert read_sequences(spark, folder).collect() == [*iter_sequences(folder)] == []
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, ROWS), tokenizer, folder)


def test_training_sequences_query_round_trips_all_documents(spark, data_dir, plain):
    texts = Counter(
        row.text for row in read_table(spark, data_dir, "documents").collect()
    )
    assert (
        decode_documents(queries.training_sequences(spark, data_dir).collect(), plain)
        == texts
    )

import hashlib
import random
from itertools import batched

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furrowcast.llm import queries
from furrowcast.llm.prefix_free import Parser
from furrowcast.llm.substring_dedup import PartitionSettings, remove_repeated_substrings
from furrowcast.sources.tables import read_table
from tests.llm.corpus import (
    SORT_LAST,
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
)


def reference_substring_dedup(rows, min_length):
    """Map each (doc_id, text) row to its removed spans and remaining bytes."""
    encoded_docs = {
        row: (SORT_LAST if row[0] is None else row[0], (row[1] or "").encode())
        for row in rows
    }
    first_doc_ids = {}
    for doc_id, data in sorted(encoded_docs.values()):
        for pos in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[pos : pos + min_length], doc_id)
    results = {}
    for row, (doc_id, data) in encoded_docs.items():
        removed_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - min_length + 1):
            if first_doc_ids[data[pos : pos + min_length]] < doc_id:
                removed_mask[pos : pos + min_length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        results[row] = [*zip(boundaries[::2], boundaries[1::2])], np.frombuffer(
            data, np.uint8
        )[~removed_mask].tobytes()
    return results


def repetitive_rows():
    rng = random.Random(5)
    passage = generate_text("passage", 25)
    original = generate_text("original", 300)
    texts = [
        f"{generate_text(n, 8)} {passage} {generate_text(-n, 8)}" for n in range(1, 40)
    ]
    texts += [replace_random_words(original, n, n % 4) for n in range(12)]
    texts += ["".join(rng.choices("ab", [30, 1], k=400)) for _ in range(8)]
    texts += [
        "\0" * 70,
        "\0" * 49,
        "\0" * 50,
        f"é{'x' * 49}é",
        f"©{'x' * 49}è",
        generate_text(7, 30) * 3,
    ]
    return [*zip(rng.sample(range(500), len(texts)), texts)]


@settings(deadline=None, max_examples=200)
@given(st.integers(12, 51), st.integers(1, 40), st.integers(0, 2**32))
def test_parser_suffix_order_matches_full_suffix_sort(length, period, seed):
    rng = np.random.default_rng(seed)
    data = np.resize(rng.integers(3, size=period, dtype=np.uint8), 500)
    data[rng.integers(500, size=6)] = 255
    offsets = np.array([0, *sorted(rng.integers(501, size=3)), 500])
    parser = Parser(length)
    phrases = parser.parse(data, offsets)
    order = parser.suffix_order(data, phrases)

    starts = phrases.start[order.phrase] + order.offset
    expected_starts = [
        pos
        for start, stop in zip(offsets, offsets[1:])
        for pos in range(start, stop - length + 1)
    ]
    prefixes = [data[pos : pos + length].tobytes() for pos in starts]
    assert sorted(starts) == expected_starts and prefixes == sorted(prefixes)
    assert order.repeats.tolist() == [
        a == b for a, b in zip([None, *prefixes], prefixes)
    ]


@pytest.mark.parametrize(
    ("length", "workload", "batch_rows"),
    [
        (50, PartitionSettings(), 10_000),
        (50, PartitionSettings(3000, 5, 3), 7),
        (21, PartitionSettings(20_000, 30, 1), 50),
    ],
)
def test_removed_spans_match_reference(spark, length, workload, batch_rows):
    rows = [*repetitive_rows(), *edge_case_rows()]
    docs_df = documents(spark, rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        result_df = remove_repeated_substrings(
            docs_df.withColumn("given", docs_df.text), length, workload
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    actual = result_df.collect()
    expected = reference_substring_dedup(rows, length)
    assert len(actual) == len(rows)
    assert_extra_columns_preserved(result_df, actual[0])
    for row in actual:
        spans, kept_bytes = expected[row.doc_id, row.given]
        assert ([*map(tuple, row.removed_spans)], row.kept_bytes) == (spans, kept_bytes)
        data = (row.given or "").encode()
        boundaries = [0, *(boundary for span in spans for boundary in span), len(data)]
        parts = [
            data[start:stop].decode(errors="ignore")
            for start, stop in batched(boundaries, 2)
        ]
        assert (row.text, row.n_bytes) == (
            None if row.given is None else "".join(parts),
            len(data),
        )


def test_fully_removes_long_duplicate_and_long_single_character_run(spark):
    rows = [
        (1, generate_text(1, 60_000)),
        (2, generate_text(1, 60_000)),
        (3, "a" * 60),
        (4, "a" * 200_000),
    ]
    actual = (
        remove_repeated_substrings(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.text for row in actual] == [rows[0][1], "", rows[2][1], ""]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "short"), (2, "short")], [(1, generate_text(1, 40))]]
)
def test_input_without_repeated_substrings_is_unchanged(spark, rows):
    actual = remove_repeated_substrings(documents(spark, rows)).collect()
    assert sorted((row.doc_id, row.text) for row in actual) == rows


def test_query_matches_reference(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    actual = {
        row.doc_id: row
        for row in queries.repeated_substrings(spark, data_dir).collect()
    }
    assert len(actual) == len(rows)
    for (doc_id, text), (spans, kept_bytes) in reference_substring_dedup(
        rows, 50
    ).items():
        n_bytes = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert actual[doc_id][1:5] == (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            digest,
        )

"""Tests for secret scanning. All keys, passwords and digests in this file are fake."""

import random
import re
import string

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col

from furrowcast.llm.forest import fit_forest
from furrowcast.llm.secret_scan import (
    DICTIONARY,
    find_candidates,
    finding_features,
    scan_secrets,
    train_secret_model,
)
from furrowcast.sources.tables import create_local_df
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import physical_plan

FILE_SCHEMA = "doc_id long, text string, source string, is_secret boolean"
FINDING_SCHEMA = (
    "path string, before string, candidate string, after string, is_secret boolean"
)
FAKE_SECRET_KEY = "q7Zr2LmX9vTb4NcK8wYd"


def generate_synthetic_files(seed, count):
    rng = random.Random(seed)
    for doc_id in range(count):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 40))
        )
        digest = f"{rng.getrandbits(160):040x}"
        words = rng.sample(DICTIONARY, 5)
        line, path, is_secret = rng.choice(
            [
                (f'token = "{digest}"', "app/main.py", True),
                (f"api_key: {key}", "deploy/prod.yaml", True),
                (f"api_key: {key}", "tests/fixture.yaml", False),
                (f"see commit {digest}", "app/main.py", False),
                (f'token = "{"_".join(words)}"', "app/main.py", False),
                ("".join(map(str.title, words)), "app/main.py", False),
            ]
        )
        yield doc_id, f"{generate_text(doc_id, 9)} {line} {generate_text(-doc_id, 9)}", path, is_secret


@pytest.fixture(scope="module")
def model(spark):
    files_df = create_local_df(spark, generate_synthetic_files(1, 400), FILE_SCHEMA)
    return train_secret_model(
        find_candidates(files_df).join(files_df, "doc_id"), n_trees=12
    )


def test_candidates_have_exact_offsets_and_context(spark):
    texts = [
        f"🌾 {FAKE_SECRET_KEY} then {FAKE_SECRET_KEY}==, end",
        'DB_PASSWORD=hunter2!x pw = "p@ssw0rd" url https://example.com/a aplainlonglowercaseword',
        f"SERVICE_2_ACCESS_KEY={FAKE_SECRET_KEY}",
        f"{FAKE_SECRET_KEY} " * 3000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), *edge_case_rows(), (None, texts[2])]
    candidates = (
        find_candidates(documents(spark, rows)).orderBy("doc_id", "start").collect()
    )
    assignment_parts = ["SERVICE_2_ACCESS_KEY", FAKE_SECRET_KEY]
    expected = [
        *assignment_parts,
        FAKE_SECRET_KEY,
        f"{FAKE_SECRET_KEY}==",
        "hunter2!x",
        "p@ssw0rd",
        *assignment_parts,
        *[FAKE_SECRET_KEY] * 3000,
    ]
    assert [row.candidate for row in candidates] == expected
    for row in candidates:
        text = texts[2 if row.doc_id is None else row.doc_id]
        assert text[row.start : row.stop] == row.candidate and row.path == ""
        assert text[: row.start].endswith(row.before) and text[row.stop :].startswith(
            row.after
        )
    assert (candidates[1].before, candidates[2].after) == (
        "SERVICE_2_ACCESS_KEY=",
        f" then {FAKE_SECRET_KEY}==, end",
    )


ASSIGNMENTS = [
    'password = "h7!Kq2x"',
    'password  =  "Tr0ub4dor&3x"',
    "password:\tTr0ub4dor&3x",
    "'password' => 'Tr0ub4dor&3x',",
    f"pin ={' ' * 500}7",
]


def test_assigned_values_are_candidates_regardless_of_length_and_spacing(spark):
    candidates = (
        find_candidates(documents(spark, enumerate(ASSIGNMENTS)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.candidate for row in candidates] == [
        "h7!Kq2x",
        *["Tr0ub4dor&3x"] * 3,
        "7",
    ]


def reference_candidate_spans(text):
    """Yield each candidate's (start, stop) offsets by scanning the text without a regex."""
    alphanumeric = set(string.ascii_letters + string.digits)
    key_chars = alphanumeric | set("_+/-")
    delimiters = set(string.whitespace + "\"',;<>=")

    def find_run_end(pos, predicate):
        while pos < len(text) and predicate(text[pos]):
            pos += 1
        return pos

    def match_span_at(pos):
        previous_char = text[pos - 1] if pos else ""
        if previous_char in ("=", ":"):
            start = find_run_end(pos + (text[pos] == ">"), " \t".__contains__)
            start += text[start : start + 1] in ('"', "'")
            stop = find_run_end(start, lambda char: char not in delimiters)
            if stop > start and not text.startswith("//", start):
                return start, stop
        run = text[pos : find_run_end(pos, key_chars.__contains__)]
        has_camel_case = any(a.islower() and b.isupper() for a, b in zip(run, run[1:]))
        if (
            previous_char not in key_chars
            and len(run) >= 16
            and (has_camel_case or any(map(str.isdigit, run)))
        ):
            return pos, pos + len(run)

    pos = 0
    while pos < len(text):
        start, pos = match_span_at(pos) or (None, pos + 1)
        if start is not None:
            for padding in ("==", "="):
                next_char = text[pos + len(padding) : pos + len(padding) + 1]
                if text.startswith(
                    padding, pos
                ) and next_char not in alphanumeric | set("_\"'"):
                    pos += len(padding)
                    break
            yield start, pos


def test_candidate_spans_and_features_match_reference(spark):
    rng = random.Random(4)
    parts = [*"==::> \t\n\"',/é", "//", "ab", "Z9", "token", FAKE_SECRET_KEY]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(400)] + ASSIGNMENTS
    candidates_df = find_candidates(documents(spark, enumerate(texts)))
    actual = (
        candidates_df.withColumns(finding_features(["token"]))
        .orderBy("doc_id", "start")
        .collect()
    )
    expected = [
        (n, *span)
        for n, text in enumerate(texts)
        for span in reference_candidate_spans(text)
    ]
    assert [(row.doc_id, row.start, row.stop) for row in actual] == expected

    char_classes = string.ascii_uppercase, string.ascii_lowercase, string.digits
    for row in actual:
        text, value = texts[row.doc_id], row.candidate
        assert text[row.start - len(row.before) : row.stop + len(row.after)] == "".join(
            row[4:7]
        )
        class_flags = [[char in chars for chars in char_classes] for char in value]
        n_transitions = sum(a != b for a, b in zip(class_flags, class_flags[1:]))
        counts = np.array(
            [n_transitions, sum(map(str.isdigit, value)), 5 * value.count("token")]
        )
        ratios = [row.transition_rate, row.digit_share, row.dictionary_coverage]
        assert ratios == pytest.approx(counts / len(value)) and row.length == len(value)


def test_finding_features_have_expected_values(spark):
    row = ("docs/a.md", 'the Token = "', "getUser_42qz", '" (sha1)', None)
    finding_df = create_local_df(spark, [row], FINDING_SCHEMA)
    features = finding_features(["get", "user"])
    assert finding_df.withColumns(features).select(
        *features
    ).first().asDict() == pytest.approx(
        {
            "length": 12,
            "transition_rate": 5 / 12,
            "digit_share": 2 / 12,
            "capital_share": 1 / 12,
            "separator_share": 1 / 12,
            "n_distinct_chars": 11,
            "dictionary_coverage": 7 / 12,
            "in_settings_path": 0,
            "in_harmless_path": 1,
            "is_assigned": 1,
            "after_secret_word": 1,
            "after_harmless_word": 0,
            "before_harmless_word": 1,
        }
    )


def test_compiled_forest_matches_spark_ml_probabilities(spark):
    points = np.random.default_rng(0).random((300, 3))
    rows = [(x, y, bool(x * y + noise / 4 > 0.4)) for x, y, noise in points.tolist()]
    training_df = create_local_df(
        spark, rows, "x double, y double, truth boolean"
    ).coalesce(1)
    forest = fit_forest(
        training_df, ["x", "y"], "truth", n_trees=5, max_depth=4, seed=1
    )
    features_df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        training_df
    )
    estimator = RandomForestClassifier(numTrees=5, maxDepth=4, seed=1)
    reference_model = estimator.fit(
        features_df.withColumn("label", col("truth").cast("double"))
    )
    scored_rows = features_df.select("features", forest.probability()).collect()
    # Once a session has observed metrics, Spark cannot serialize a newly trained model for its tasks.
    expected = [
        reference_model.predictProbability(row.features)[1] for row in scored_rows
    ]
    np.testing.assert_allclose([row[1] for row in scored_rows], expected)


def test_forest_filters_false_positives_in_held_out_files(spark, model):
    files_df = create_local_df(spark, generate_synthetic_files(2, 300), FILE_SCHEMA)
    labels = {row.doc_id: row.is_secret for row in files_df.collect()}
    findings_df = scan_secrets(files_df, model)
    findings = findings_df.collect()
    assert len(findings) == 300 and max(len(row.preview) for row in findings) <= 5
    assert np.mean([row.is_secret == labels[row.doc_id] for row in findings]) >= 0.98
    assert not re.search("Python|Arrow|UDF|RDD", physical_plan(findings_df))


def test_edge_cases_and_empty_input_have_no_findings(spark, model):
    assert scan_secrets(documents(spark, edge_case_rows()), model).collect() == []
    assert scan_secrets(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("label", "score"), [(None, 1.0), (False, 0.0), (True, 1.0)])
def test_training_handles_single_class_or_missing_labels(spark, label, score):
    findings = [(None, None, FAKE_SECRET_KEY, None, label), ("a", "b", None, "c", True)]
    model = train_secret_model(
        create_local_df(spark, findings * 2, FINDING_SCHEMA), n_trees=1
    )
    assert (
        scan_secrets(documents(spark, [(1, FAKE_SECRET_KEY * 20_000)]), model)
        .first()
        .score
        == score
    )

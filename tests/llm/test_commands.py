"""Tests for the command-line interface, using synthetic tables."""

import pandas as pd
import pytest

from furrowcast.llm.__main__ import main
from tests.llm.corpus import generate_text

TEXTS = [generate_text(0, 60), generate_text(0, 60), 'key = "q7Zr2LmX9vTb4NcK8wYd"']
TABLES = {
    "docs": {"doc_id": [1, 2, 3], "text": TEXTS},
    "items": {"item_id": ["q"], "text": [generate_text(0, 12)]},
    "turns": {
        "conv_id": [1, 1],
        "turn": [0, 1],
        "name": ["ana", "bo"],
        "text": ["Hi", "Yes"],
    },
    "pages": {
        "page_id": [1, 2],
        "url": ["http://a.net/", None],
        "unwanted": [True, False],
    },
    "chats": {"conv_id": [1], "turn": [0], "role": ["user"], "text": ["Hi."]},
    "vectors": {"embedding": [[0.0], [2.0]]},
    "rules": {"host": ["net"], "path": ["/"], "verdict": ["block"]},
}


@pytest.fixture
def command(spark, tmp_path):
    """Write the input tables and return a CLI runner that expands '@' to the temp directory."""
    for name, columns in TABLES.items():
        pd.DataFrame(columns).to_parquet(tmp_path / name)
    timezone_conf = (
        f"spark.sql.session.timeZone={spark.conf.get('spark.sql.session.timeZone')}"
    )
    return lambda line: main(
        ["--conf", timezone_conf, *line.replace("@", f"{tmp_path}/").split()]
    )


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    [
        ("quality-rules --input @docs", "kept", [False, True, True]),
        ("drop-near-duplicates --input @docs", "doc_id", [1, 3]),
        ("dedup-substrings --input @docs", "text", sorted(["", *TEXTS[1:]])),
        ("find-contamination --input @docs --benchmark @items", "n_hit", [0, 12, 12]),
        ("scan-secrets --input @docs", "start", [7]),
        ("format-chats --input @turns --speaker-column name", "speaker", ["ana", "bo"]),
        (
            "filter-urls --input @pages --site-rules @rules --labels @pages",
            "path",
            ["", "/"],
        ),
        ("repair-chats --input @chats", "role", ["assistant", "user"]),
        ("fingerprint --input @docs", "doc_id", [1, 2, 3]),
        (
            "whiten --input @vectors",
            "whitened",
            [pytest.approx([-1]), pytest.approx([1])],
        ),
    ],
)
def test_command_writes_expected_output(command, tmp_path, line, column, expected):
    command(f"{line} --output @out")
    assert sorted(pd.read_parquet(tmp_path / "out")[column].dropna()) == expected


def test_incremental_whitening_fit_applies_to_first_batch(command, tmp_path):
    pd.DataFrame({"embedding": [[6.0], [8.0], None]}).to_parquet(tmp_path / "later")
    command("fit-whitening --input @vectors --output @first")
    command("fit-whitening --input @later --extend @first --output @both")
    command("whiten --input @vectors --fit @both --output @out")
    whitened = sorted(value for (value,) in pd.read_parquet(tmp_path / "out").whitened)
    assert whitened == pytest.approx([-4 / 10**0.5, -2 / 10**0.5])


def test_repair_prefers_deletion_when_insert_cost_is_high(command, tmp_path):
    command("repair-chats --input @chats --insert-cost 9 --output @out")
    assert pd.read_parquet(tmp_path / "out" / "report.parquet").cost.tolist() == [3]
    assert pd.read_parquet(tmp_path / "out" / "messages.parquet").empty

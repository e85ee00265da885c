import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from furrowcast.llm import queries
from furrowcast.llm.quality import Threshold, apply_quality_rules
from furrowcast.llm.queries_sql import DOCUMENT_COUNTS_SQL
from furrowcast.sources.tables import create_local_df, read_table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_table, physical_plan

DOC_WITH_LANG_SCHEMA = "doc_id long, text string, lang string"


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def failures(spark, rows, **options):
    results = apply_quality_rules(
        create_local_df(spark, rows, DOC_WITH_LANG_SCHEMA), **options
    ).collect()
    assert all(row.kept == (not row.failed_rules) for row in results)
    return [row.failed_rules for row in sorted(results)]


def test_counts_match_reference(spark):
    texts = [
        "a a a a",
        "a b c x a b c",
        "a b a b",
        "x\n\nx\n \n \nx \nx",
        "🌾#* <b>\r\n🌾#* <b>\r",
    ]
    docs_df = documents(spark, [*enumerate(texts), *edge_case_rows()]).withColumn(
        "Kept", lit("stale")
    )
    result_df = apply_quality_rules(docs_df)
    rows = result_df.collect()
    assert len(rows) == len(texts) + len(edge_case_rows())
    assert_extra_columns_preserved(result_df, rows[0])
    for row in rows:
        expected = reference_counts(row.text)
        assert {name: row[name] for name in expected} == expected
        assert row.kept == (row.n_words >= 50)


def test_each_rule_rejects_text_that_violates_it(spark):
    # All of these low-quality texts are synthetic.
    lines = [generate_text(seed, 20) for seed in range(6)]
    failing_text_by_rule = {
        "n_words": generate_text(0, 49),
        "mean_word_length": " ".join(f"the {'x' * 30}{i}" for i in range(40)),
        "symbol_ratio": generate_text(0, 90).replace(" the ", " the ## "),
        "stop_word_ratio": " ".join(f"item{i}" for i in range(60)),
        "repeat_word_ratio": f"{generate_text(0, 40)} {generate_text(0, 40)}",
        "dup_line_ratio": "\n".join(f"{line}\nok\nok" for line in lines),
        "dup_line_char_ratio": "\n".join(
            [generate_text(0, 150), *["x" * 500] * 2, "y" * 9, "x" * 500]
        ),
        "bullet_line_ratio": "\n".join(f"• {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}..." for line in lines),
    }
    texts = [
        *failing_text_by_rule.values(),
        "\n".join(lines),
        generate_text(0, 50),
        None,
    ]
    *invalid_results, valid_result, min_length_result, null_result = failures(
        spark, [(n, t, "en") for n, t in enumerate(texts)]
    )
    assert all(
        rule in failed_rules
        for rule, failed_rules in zip(failing_text_by_rule, invalid_results)
    )
    assert (valid_result, min_length_result, null_result) == ([], [], ["n_words"])


def test_stop_word_rule_skips_unknown_languages(spark):
    text = " ".join(f"sana{i}" for i in range(60))
    rows = [(1, text, "fi"), (2, text, None), (3, text, "de")]
    assert failures(spark, rows) == [[], [], ["stop_word_ratio"]]


def test_custom_thresholds_apply_globally_or_per_language(spark):
    rows = [(1, "a b c", "en"), (2, "a b c", "de"), (3, "a b c d e", None)]
    thresholds = [Threshold("n_words", minimum=4, lang="de"), ("n_words", None, 4)]
    assert failures(spark, rows, thresholds=thresholds) == [
        [],
        ["n_words"],
        ["n_words"],
    ]
    assert failures(spark, rows, thresholds=[]) == [[], [], []]
    with pytest.raises(ValueError, match="n_typos"):
        failures(spark, rows, thresholds=[("n_typos", 0, 1)])


def test_empty_input_returns_no_rows(spark):
    assert failures(spark, []) == []


def test_plan_has_no_shuffle_or_python_udf(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    plan = physical_plan(apply_quality_rules(docs_df).filter("kept"))
    assert not re.search("Exchange|Python|UDF", plan)
    assert plan.count("Generate") == 1


def test_query_matches_reference_sql_and_labels(spark, data_dir, duck):
    result_df = queries.quality_rules(spark, data_dir)
    expected = pa.table(duck.sql(DOCUMENT_COUNTS_SQL))
    assert_same_table(result_df.select(*expected.column_names), expected, ["doc_id"])
    labelled_rows = result_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.kept == (row.quality == 1 and not row.base_failed) for row in labelled_rows
    )

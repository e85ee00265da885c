"""Text quality rules: a threshold table compiled into a single projection of built-in functions.

Words are split on ASCII whitespace and lines on \\n; blank lines are not counted.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
)

from furrowcast.llm.frames import let, named_struct, text_or_empty, with_fields


class Threshold(NamedTuple):
    """Inclusive bounds for a metric. Applies to one language, or to all if `lang` is None."""

    measure: str
    minimum: float | None = None
    maximum: float | None = None
    lang: str | None = None


THRESHOLDS = (
    Threshold("n_words", minimum=50),
    Threshold("mean_word_length", minimum=3, maximum=12),
    Threshold("symbol_ratio", maximum=0.1),
    Threshold("stop_word_ratio", minimum=0.01),
    Threshold("repeat_word_ratio", maximum=0.5),
    Threshold("dup_line_ratio", maximum=0.5),
    Threshold("dup_line_char_ratio", maximum=0.3),
    Threshold("bullet_line_ratio", maximum=0.9),
    Threshold("ellipsis_line_ratio", maximum=0.3),
)

# The most common function words in each language.
STOP_WORDS = {
    "en": "a and are as at be by for from in is it not of on that the this to was with".split(),
    "de": """
        als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    """.split(),
    "es": "al con de del el en es la las lo los no para por que se su un una y".split(),
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une".split(),
}

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "dup_line_char_ratio": ("dup_line_chars", "line_chars"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = tuple(
    dict.fromkeys(count for pair in RATIOS.values() for count in reversed(pair))
)

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_BULLETS = ("- ", "* ", "•")
_ELLIPSES = ("...", "…")
_REPEAT_WINDOW = 3


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Iterable[Sequence] = THRESHOLDS,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Add the COUNTS and RATIOS metrics, `failed_rules`, and `kept` (true if no rule failed).

    `thresholds` holds `Threshold`-shaped rows, each on any count or ratio. `n_dup_lines` counts
    lines that duplicate an earlier line, and `n_repeat_words` counts words covered by any trigram
    that occurs more than once.

    A null metric never fails a rule. Ratios with a zero denominator are null, so null or empty
    text fails only on length. `n_stop_words` includes stop words from all configured languages,
    since documents can mix languages, and is null when `lang` is missing, null or not in
    `stop_words`. Metrics are computed on the full text, without truncation.
    """
    rules = [Threshold(*row) for row in thresholds]
    if unknown := {rule.measure for rule in rules} - {*COUNTS, *RATIOS}:
        raise ValueError(f"Unknown quality measure(s): {', '.join(sorted(unknown))}")
    lang = (col("lang") if "lang" in docs.columns else lit(None)).cast("string")

    def evaluate_rules(counts: Column) -> Column:
        metrics = {name: counts[name].cast("long") for name in COUNTS}
        for name, (numerator, denominator) in RATIOS.items():
            metrics[name] = try_divide(counts[numerator], counts[denominator])
        violations = [
            _rule_violation(rule, metrics[rule.measure], lang) for rule in rules
        ]
        failed_rules = array_distinct(
            array_compact(array(*violations).cast("array<string>"))
        )
        return named_struct(
            **metrics, failed_rules=failed_rules, kept=size(failed_rules) == 0
        )

    return with_fields(
        docs, let(_text_counts(text_or_empty(), lang, stop_words), evaluate_rules)
    )


def _rule_violation(rule: Threshold, value: Column, lang: Column) -> Column:
    """Return the rule's metric name if the row violates the rule, otherwise null."""
    violated = (value < lit(rule.minimum)) | (value > lit(rule.maximum))
    return when(
        violated if rule.lang is None else violated & (lang == rule.lang), rule.measure
    )


def _text_counts(
    text: Column, lang: Column, stop_words: Mapping[str, Sequence[str]]
) -> Column:
    stop_set = {word for words in stop_words.values() for word in words}
    # Precompute the common case variants to avoid lowercasing every word in the corpus.
    variants = sorted(
        {form for word in stop_set for form in (word, word.title(), word.upper())}
    )

    def compute_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        n_stop_words = size(F.filter(words, lambda word: word.isin(variants)))
        bullet_lines = F.filter(
            lines, lambda line: exists(lit([*_BULLETS]), line.startswith)
        )
        ellipsis_lines = F.filter(
            lines, lambda line: exists(lit([*_ELLIPSES]), line.endswith)
        )
        return named_struct(
            n_words=size(words),
            word_chars=_total_chars(words),
            n_symbols=regexp_count(text, lit(_SYMBOL)),
            n_stop_words=when(lang.isin(*stop_words), n_stop_words),
            n_repeat_words=let(_word_ngrams(words), _count_words_in_repeats),
            n_lines=size(lines),
            line_chars=_total_chars(lines),
            n_dup_lines=size(lines) - size(array_distinct(lines)),
            dup_line_chars=_total_chars(lines) - _total_chars(array_distinct(lines)),
            n_bullet_lines=size(bullet_lines),
            n_ellipsis_lines=size(ellipsis_lines),
        )

    tokenized = named_struct(
        words=regexp_extract_all(text, lit(_WORD), 0),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(_WORD)),
    )
    return let(tokenized, compute_counts)


def _total_chars(texts: Column) -> Column:
    return length(array_join(texts, ""))


def _word_ngrams(words: Column) -> Column:
    """Return all word n-grams of size `_REPEAT_WINDOW` as space-separated strings."""
    first_words = F.slice(words, 1, greatest(size(words) - _REPEAT_WINDOW + 1, lit(0)))
    offsets = range(1, _REPEAT_WINDOW)
    return transform(
        first_words,
        lambda word, pos: concat_ws(" ", word, *[words[pos + n] for n in offsets]),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to find duplicates in O(n log n)."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            before = get(sorted_ngrams, index - 1)
            after = get(sorted_ngrams, index + 1)
            return (ngram["window"] == before["window"]) | (
                ngram["window"] == after["window"]
            )

        word_positions = transform(
            F.filter(sorted_ngrams, is_duplicate),
            lambda ngram: array(*[ngram["at"] + n for n in range(_REPEAT_WINDOW)]),
        )
        return size(array_distinct(flatten(word_positions)))

    indexed_ngrams = transform(
        windows, lambda window, pos: named_struct(window=window, at=pos)
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(sort_array(indexed_ngrams), count_covered_words)
    )

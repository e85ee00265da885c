"""Finding credentials in texts, in built-in functions only.

A broad pattern proposes candidates. A random forest, trained on findings that people have
labelled, then tells secrets from checksums, ids, placeholders and long names.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    isnotnull,
    lag,
    lead,
    least,
    left,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    zip_with,
)

from furrowcast.llm.forest import Forest, fit_forest
from furrowcast.llm.frames import named_struct, store, text_or_empty, training_sample

CONTEXT_CHARS = 48
MAX_TRAINING_ROWS = 20_000

# Words that names and placeholders are commonly made of.
DICTIONARY = """
    access account admin api application auth base buffer build cache change class client code
    config connection content context controller count create data default delete demo dummy
    element enter error event example factory fake field file format function get handler header
    here image index input insert item key length list local login manager max message method
    model module name none null number object option output page pass password path placeholder
    provider public query read redacted release replace report request resource response result
    sample secret server service session set size source state string system table test text time
    token type update user value version view word write xxx your
""".split()

# Words beside a candidate, and parts of its path, that speak for or against a credential.
_SECRET_WORDS = "auth|bearer|credential|key|pass|pwd|secret|token"
_BENIGN_WORDS = (
    "checksum|commit|digest|etag|example|hash|id|md5|revision|sample|sha[0-9]*|uuid"
)
_SETTINGS_PATHS = r"conf|credential|deploy|secret|settings|\.env"
_BENIGN_PATHS = r"docs?/|example|fixture|mock|sample|test|\.lock|\.sum"

_KEY_CHAR = "[A-Za-z0-9_+/-]"
# A long run of key characters with a digit or an inner capital.
_KEY_LIKE = f"(?<!{_KEY_CHAR})(?={_KEY_CHAR}{{16}})(?={_KEY_CHAR}*?(?:[0-9]|[a-z][A-Z])){_KEY_CHAR}++"
# What may stand between a = or : and its value. A match includes this, but its candidate does not.
_VALUE_PREFIX = r""">?[ \t]*+["']?+"""
# An assigned value of any length, but for the rest of an address.
_ASSIGNED_VALUE = rf"""(?<=[=:]){_VALUE_PREFIX}(?!//)[^\s"',;<>=]++"""
_CANDIDATE_PATTERN = (
    f"(?<![A-Za-z0-9])(?:{_ASSIGNED_VALUE}|{_KEY_LIKE})(?:={{1,2}}(?![\\w\"']))?"
)

_FINDING_COLUMNS = ["path", "before", "candidate", "after"]


@dataclass(frozen=True)
class SecretModel:
    """A forest over the `finding_features`, and the dictionary that it was trained with."""

    forest: Forest
    dictionary: tuple[str, ...]


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Strings that may be credentials: doc_id, path, start, stop, before, candidate and after.

    Offsets count characters from 0, without the `stop`. `before` and `after` are the neighbouring
    CONTEXT_CHARS, or fewer where candidates stand close together. Texts of any length are searched
    whole. A null text has no candidates, a null or absent path is empty, and repeated rows are
    reported once. Other columns are ignored.
    """
    text, reach = col("text"), lit(CONTEXT_CHARS)
    # Each gap between matches, with the match that follows it; the last one has none.
    steps = zip_with(
        split(text, _CANDIDATE_PATTERN),
        regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0),
        lambda gap, match: named_struct(
            candidate=regexp_replace(match, f"^{_VALUE_PREFIX}", ""),
            n_chars=F.length(concat_ws("", gap, match)),
            opening=left(concat_ws("", gap, match), reach),
            lead=right(
                concat_ws("", gap, regexp_extract(match, _VALUE_PREFIX, 0)), reach
            ),
        ),
    )
    where = col(path).cast("string") if path in docs.columns else lit(None)
    keyed = docs.filter(text.rlike(_CANDIDATE_PATTERN)).select(
        "doc_id",
        text_or_empty(where).alias("path"),
        F.hash(text).alias("variant"),
        text,
    )
    document = ["doc_id", "path", "variant"]
    rows = keyed.select(*document, posexplode(steps))
    in_order = Window.partitionBy(*document).orderBy("pos")
    stop = F.sum("n_chars").over(in_order)
    earlier = lag(concat("lead", "candidate")).over(in_order)
    later = [lead("opening", steps_on).over(in_order) for steps_on in (1, 2)]
    return (
        rows.select(*document, "pos", "col.*")
        .distinct()
        .select(
            "doc_id",
            "path",
            (stop - F.length("candidate")).alias("start"),
            stop.alias("stop"),
            right(concat_ws("", earlier, "lead"), reach).alias("before"),
            "candidate",
            left(concat_ws("", *later), reach).alias("after"),
        )
        .filter(isnotnull("candidate"))
    )


def finding_features(dictionary: Sequence[str]) -> dict[str, Column]:
    """What the forest sees of a row (path, before, candidate, after), by feature name."""
    candidate = col("candidate")
    length = F.length("candidate")
    path = lower("path")
    before = lower("before")
    after = lower("after")
    words = "|".join(
        re.escape(word.lower()) for word in sorted(dictionary, key=len, reverse=True)
    )
    n_runs = regexp_count(candidate, lit("[A-Z]+|[a-z]+|[0-9]+|[^A-Za-z0-9]+"))
    harmless = f"(?<![a-z])(?:{_BENIGN_WORDS})(?![a-z])"

    def share(pattern: str, of: Column = candidate) -> Column:
        return 1 - F.length(regexp_replace(of, pattern, "")) / length

    features = {
        "length": length,
        "transition_rate": (n_runs - 1) / length,
        "digit_share": share("[0-9]"),
        "capital_share": share("[A-Z]"),
        "separator_share": share("[-_./]"),
        "n_distinct_chars": size(array_distinct(split(candidate, ""))),
        "dictionary_coverage": share(words, lower(candidate)),
        "in_settings_path": path.rlike(_SETTINGS_PATHS),
        "in_harmless_path": path.rlike(_BENIGN_PATHS),
        "is_assigned": before.rlike(rf"[=:]{_VALUE_PREFIX}\z"),
        "after_secret_word": before.rlike(rf"(?:{_SECRET_WORDS})\w*(?:\W+\w+)?\W*\z"),
        "after_harmless_word": before.rlike(rf"{harmless}(?:\W+\w+)?\W*\z"),
        "before_harmless_word": after.rlike(rf"\A\W*(?:\w+\W+)?{harmless}"),
    }
    return {name: value.cast("double") for name, value in features.items()}


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_training_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 30,
    max_depth: int = 8,
) -> SecretModel:
    """Learn from rows of `find_candidates` to which a boolean `is_secret` was added.

    At most `max_training_rows` distinct findings are used, chosen by their hash. Findings without
    a candidate or a label are ignored. With none left, the model takes every candidate for a
    secret.
    """
    features = finding_features(dictionary)
    columns = [text_or_empty(name).alias(name) for name in _FINDING_COLUMNS]
    labelled = findings.select(
        *columns, col("is_secret").cast("boolean").alias("is_secret")
    )
    usable = labelled.filter((col("candidate") != "") & isnotnull("is_secret"))
    chosen = training_sample(usable, max_training_rows)
    examples = store(
        chosen.withColumns(features).select(*features, "is_secret"), "findings"
    )
    forest = fit_forest(examples, [*features], "is_secret", n_trees, max_depth)
    return SecretModel(forest, tuple(dictionary))


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: str = "source", min_score: float = 0.5
) -> DataFrame:
    """Each row of `find_candidates` as doc_id, path, start, stop, preview, score and `is_secret`.

    The preview shows only a candidate's first characters, so that a report leaks nothing.
    """
    described = find_candidates(docs, path).withColumns(
        finding_features(model.dictionary)
    )
    shown = left("candidate", least(lit(4), (F.length("candidate") / 5).cast("int")))
    return described.select(
        "doc_id",
        "path",
        "start",
        "stop",
        concat(shown, lit("…")).alias("preview"),
        model.forest.probability().alias("score"),
    ).withColumn("is_secret", col("score") >= min_score)

"""Parse and validate site-submitted CSV files, stored as a table of (site_id, file_name, content).

Every file has its own header, which Spark's CSV reader cannot handle: it applies one header to
all files and fails or misaligns fields for the rest. This module splits files into records and
fields with regular expressions, and resolves each column against its own file's header.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    greatest,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from furrowcast.columns import (
    LOG_NUMERIC_COLUMNS,
    LOG_TEXT_COLUMNS,
    MEASURES,
    TARGET,
    UNKNOWN_UNIT,
)
from furrowcast.functions.dates import parse_date

STATUS_ACCEPTED = "ok"
NULL_VALUES = ["", "NA", "N/A", "NaN", "null"]

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_NON_EMPTY_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


@dataclass(frozen=True)
class FileLayout:
    """The columns to parse from one type of file, in addition to `date`.

    Columns missing from the header take their value from `defaults`, or are null if it has none.
    """

    file_name: str
    columns: list[str]
    numbers: list[str]
    required: list[str]
    defaults: dict[str, float | str]


WEATHER_FILE = FileLayout(
    file_name="weather.csv",
    columns=MEASURES,
    numbers=MEASURES,
    required=["date"],
    defaults=dict.fromkeys(MEASURES, 0.0),
)
IRRIGATION_FILE = FileLayout(
    file_name="irrigation.csv",
    columns=[TARGET, "irrigation_unit", *LOG_TEXT_COLUMNS, *LOG_NUMERIC_COLUMNS],
    numbers=[TARGET, *LOG_NUMERIC_COLUMNS],
    required=["date", TARGET],
    defaults={"irrigation_unit": UNKNOWN_UNIT},
)


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        stripped = regexp_replace(field, r'(?s)^"(.*)"', "$1")
        unescaped = replace(stripped, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    plain_fields = split(record, ",")
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        plain_fields
    )


def _extract_raw_fields(files_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return one row per data record, with each of `columns` as a string, or null if missing."""
    content = regexp_replace("content", r"^\uFEFF", "")
    expected_cols = lit(columns)
    header = col("header")
    indices = transform(
        expected_cols, lambda name: array_position(header, name).cast("int") - 1
    )
    records_df = (
        files_df.withColumn(
            "records", regexp_extract_all(content, lit(_NON_EMPTY_RECORD_PATTERN), 0)
        )
        .withColumn("header", _split_fields(coalesce(get("records", 0), lit(""))))
        .withColumns({"absent": array_except(expected_cols, header), "places": indices})
        .select("*", posexplode_outer(F.slice("records", 2, size("records"))))
        .withColumn("cells", _split_fields(col("col")))
    )
    fields = {
        name: expr(f"get(cells, places[{index}])") for index, name in enumerate(columns)
    }
    return records_df.select(
        "site_id",
        "file_name",
        "absent",
        (col("pos") + 1).cast("long").alias("row_no"),
        *[
            when(~field.isin(NULL_VALUES), field).alias(name)
            for name, field in fields.items()
        ],
    )


def parse_files(files_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse the files matching `layout` into one typed row per record, including invalid files.

    A file without data rows produces one row with a null `row_no`. `absent` lists the expected
    columns missing from the header, and `bad_number` flags rows with a malformed numeric value.
    """
    matching_df = files_df.filter(col("file_name") == layout.file_name)
    casts = {name: col(name).try_cast("double") for name in layout.numbers}
    for name, default in layout.defaults.items():
        value = casts.get(name, col(name))
        casts[name] = when(array_contains("absent", name), default).otherwise(value)
    invalid_flags = [~col(name).rlike(_DECIMAL_PATTERN) for name in layout.numbers]
    checks = {
        "date": parse_date(col("date")),
        "bad_number": greatest(lit(False), *invalid_flags),
    }
    return _extract_raw_fields(matching_df, ["date", *layout.columns]).withColumns(
        {**casts, **checks}
    )


def audit_files(parsed_df: DataFrame) -> DataFrame:
    """Validate each file, returning its `status`, `n_rows` and zero-filled measures (`padded`).

    The status is the first match among 'missing_column', 'bad_date', 'bad_number' and 'ok'.
    `n_rows` and `padded` are null unless the status is 'ok'.
    """
    file_stats_df = parsed_df.groupBy("site_id", "file_name", "absent").agg(
        count("row_no").alias("n_rows"),
        count("date").alias("n_dates"),
        F.max("bad_number").alias("bad_number"),
    )
    is_weather = col("file_name") == WEATHER_FILE.file_name
    required_cols = when(is_weather, lit(WEATHER_FILE.required)).otherwise(
        lit(IRRIGATION_FILE.required)
    )
    status = (
        when(arrays_overlap("absent", required_cols), "missing_column")
        .when(col("n_dates") < col("n_rows"), "bad_date")
        .when(col("bad_number"), "bad_number")
        .otherwise(STATUS_ACCEPTED)
    )
    return file_stats_df.withColumn("status", status).select(
        "site_id",
        "file_name",
        "status",
        when(is_accepted(), col("n_rows")).alias("n_rows"),
        when(is_accepted(), array_intersect("absent", lit(MEASURES))).alias("padded"),
    )


def is_accepted() -> Column:
    """Return a predicate that is true for audited files that passed every check."""
    return col("status") == STATUS_ACCEPTED


def filter_accepted_rows(
    parsed_df: DataFrame, audit_df: DataFrame, layout: FileLayout
) -> DataFrame:
    """Return the data rows for `layout`, excluding files rejected by the audit."""
    return (
        parsed_df.filter(
            (col("file_name") == layout.file_name) & col("row_no").isNotNull()
        )
        .join(audit_df.filter(~is_accepted()), ["site_id", "file_name"], "left_anti")
        .select("site_id", "row_no", "date", *layout.columns)
    )

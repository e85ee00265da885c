"""Tests for parsing, validating and ingesting CSV files submitted by sites."""

import csv
import io
from random import Random

import pandas as pd
import pytest

from furrowcast.columns import MEASURES, PROXY_FEATURES, TARGET
from furrowcast.jobs.site_files import build_from_site_files
from furrowcast.learning.dataset import ModelDataset
from furrowcast.plans import site_files as queries
from furrowcast.sources.site_files import (
    IRRIGATION_FILE,
    NULL_VALUES,
    WEATHER_FILE,
    filter_accepted_rows,
    audit_files,
    parse_files,
)
from furrowcast.sources.tables import create_local_df
from tests.support import day, collect_sorted_rows

FILE_SCHEMA = "site_id long, file_name string, content string"


def parse(spark, layout, contents):
    files = [
        (site_id, layout.file_name, content) for site_id, content in enumerate(contents)
    ]
    return parse_files(create_local_df(spark, files, FILE_SCHEMA), layout)


def test_audit_assigns_first_matching_status(spark):
    # Synthetic files, most of them deliberately malformed.
    cases = {
        "": ("missing_column", None),
        "Date,et0_in\n2022-03-01,x\n": ("missing_column", None),
        "date,et0_in\n2022-03-01,x\n2022-02-30,1\n": ("bad_date", None),
        "et0_in,date\n1\n": ("bad_date", None),
        'date,et0_in\n2022-03-01,"0,25"\n': ("bad_number", None),
        "date,et0_in\n2022-03-01,1d\n": ("bad_number", None),
        "date,et0_in\n2022-03-01,Infinity\n": ("bad_number", None),
        "date": ("ok", 0),
        '\ufeff\r\n"date",other,et0_in\r\n\r\n3/1/2022,text,N/A\r\n2022-03-02\r\n': (
            "ok",
            2,
        ),
    }
    audit_df = audit_files(parse(spark, WEATHER_FILE, cases))
    assert [
        row[1:] for row in collect_sorted_rows(audit_df, "site_id", "status", "n_rows")
    ] == [*cases.values()]


def test_csv_round_trip_preserves_special_characters(spark):
    notes = [
        ' a, "b" ',
        '"',
        '""',
        "x\r\n\r\ny\n",
        "\\",
        ",",
        "水 ✓",
        "lone\rreturn",
        '"long",\n' * 20_000,
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [["notes", "date", TARGET], *[[n, "3/1/2022", ".5"] for n in notes]]
    )
    parsed_df = parse(
        spark, IRRIGATION_FILE, [buffer.getvalue() + '6" pipe,2022-03-01,NA']
    )
    rows = collect_sorted_rows(
        filter_accepted_rows(parsed_df, audit_files(parsed_df), IRRIGATION_FILE)
    )
    assert rows == [
        (0, row_no, day("2022-03-01"), amount, "unknown", None, note, None, None)
        for row_no, (note, amount) in enumerate(
            [*[(n, 0.5) for n in notes], ('6" pipe', None)], 1
        )
    ]


def test_random_csv_files_parse_to_original_values(spark):
    rng, contents, expected = Random(0), [], []
    tokens = ['"', ",", "\n", "\r\n", " ", "\\", "a", "é"]
    for site_id in range(300):
        header = rng.sample(["date", TARGET, "notes", "field_name", "other"], 5)
        buffer = io.StringIO()
        line_ending = rng.choice(["\n", "\r\n", "\n\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.DictWriter(
            buffer, header, lineterminator=line_ending, quoting=quoting
        )
        writer.writeheader()
        for row_no in range(1, 4):
            sizes = rng.choices(range(5), k=3)
            notes, field, other = (
                "".join(rng.choices(tokens, k=size)) for size in sizes
            )
            writer.writerow(
                dict(date="2022-03-01", notes=notes, field_name=field, other=other)
            )
            expected.append((site_id, row_no, notes or None, field or None))
        contents.append(buffer.getvalue())
    parsed_df = parse(spark, IRRIGATION_FILE, contents)
    assert (
        collect_sorted_rows(parsed_df, "site_id", "row_no", "notes", "field_name")
        == expected
    )


def test_each_site_uses_logged_or_proxy_target_or_is_skipped(spark, tmp_path, caplog):
    weather_csv = "date,precip_in,et0_in\n2022-03-02,0,0.3\n2022-03-01,0.5,0.1\n2022-03-02,0,0.2\n"
    irrigation_csv = (
        "date,irrigation_amount\n2022-03-02,\n2022-03-02,0.4\n2022-04-01,9\n"
    )
    files = [
        (1, "weather.csv", weather_csv),
        (2, "weather.csv", weather_csv),
        (2, "irrigation.csv", irrigation_csv),
        (3, "weather.csv", weather_csv),
        (3, "irrigation.csv", "date,irrigation_amount\n"),
        (4, "weather.csv", weather_csv),
        (4, "irrigation.csv", "date\n"),
        (5, "irrigation.csv", irrigation_csv),
        (6, "weather.csv", "date,precip_in\n2022-03-01,0\n"),
        (6, "readme.txt", "et0_in is coming"),
    ]
    create_local_df(spark, files, FILE_SCHEMA).write.parquet(str(tmp_path / "files"))
    model_df = build_from_site_files(spark, str(tmp_path / "files"), str(tmp_path))

    columns = [
        "site_id",
        "position",
        TARGET,
        "et0_in",
        "days_since_rain",
        "previous_irrigation_amount",
    ]
    assert collect_sorted_rows(
        model_df, *columns, "irrigation_unit", "estimated_irrigation_need_in"
    ) == [
        (1, 1, 0.0, None, 0, 0.0, "proxy_inches", 0.0),
        (1, 2, 0.3, None, 1, 0.0, "proxy_inches", 0.3),
        (1, 3, 0.2, None, 2, 0.3, "proxy_inches", 0.2),
        (2, 1, 0.4, 0.3, 2, 0.0, "unknown", None),
        (2, 2, 0.4, 0.2, 4, 0.0, "unknown", None),
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "skipped_sites"))) == [
        (4, "irrigation.csv: missing_column"),
        (5, "no weather.csv"),
        (6, "no log, and et0_in or precip_in is absent"),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "refused_files"))
    assert collect_sorted_rows(rejected_df, "site_id", "content", "status") == [
        (4, "date\n", "missing_column")
    ]
    metadata_df = spark.read.json(str(tmp_path / "site_metadata.json"))
    assert collect_sorted_rows(
        metadata_df, "site_id", "using_proxy_target", "n_rows"
    ) == [
        (1, True, 3),
        (2, False, 2),
    ]
    assert ModelDataset.read(spark, str(tmp_path)).features == PROXY_FEATURES
    assert "5 weather files have no max_temp_f" in caplog.text


def read_with_pandas(site_id, content, layout):
    """Parse a CSV file into typed rows with pandas, or return None if any of it is invalid."""
    try:
        raw_pdf = pd.read_csv(
            io.StringIO(content),
            dtype=str,
            keep_default_na=False,
            na_values=NULL_VALUES,
        )
        raw_pdf = raw_pdf.assign(
            **{
                name: raw_pdf.get(name, default)
                for name, default in layout.defaults.items()
            }
        )
        dates = pd.to_datetime(raw_pdf[layout.required]["date"], format="mixed")
        typed_pdf = raw_pdf.reindex(columns=layout.columns).astype(
            dict.fromkeys(layout.numbers, float)
        )
    except (ValueError, KeyError):
        return None
    values = (
        typed_pdf.astype(object).where(typed_pdf.notna(), None).itertuples(index=False)
    )
    rows = [
        (site_id, n, date, *rest)
        for n, (date, rest) in enumerate(zip(dates.dt.date, values), 1)
    ]
    return None if dates.isna().any() else rows


@pytest.mark.parametrize(
    ("query", "layout"),
    [
        (queries.scan_weather_files, WEATHER_FILE),
        (queries.scan_irrigation_files, IRRIGATION_FILE),
    ],
)
def test_sample_file_scan_matches_pandas(spark, data_dir, duck, query, layout):
    files = duck.sql(
        f"FROM site_files WHERE file_name = '{layout.file_name}' ORDER BY site_id"
    )
    parsed = [
        read_with_pandas(site_id, content, layout)
        for site_id, _, content in files.fetchall()
    ]
    assert collect_sorted_rows(query(spark, data_dir)) == [
        row for rows in parsed for row in rows or []
    ]


def test_sample_model_table_has_one_row_per_day_or_valid_log_match(
    spark, data_dir, duck
):
    files = {
        (site_id, name): text
        for site_id, name, text in duck.sql("FROM site_files").fetchall()
    }
    expected = []
    for site_id in sorted(site_id for site_id, name in files if name == "weather.csv"):
        weather_rows = (
            read_with_pandas(site_id, files[site_id, "weather.csv"], WEATHER_FILE) or []
        )
        if (site_id, "irrigation.csv") in files:
            log_entries = (
                read_with_pandas(
                    site_id, files[site_id, "irrigation.csv"], IRRIGATION_FILE
                )
                or []
            )
            dates = [
                w[2]
                for w in weather_rows
                for e in log_entries
                if e[2] == w[2] and e[3] is not None
            ]
        else:
            header = files[site_id, "weather.csv"].partition("\n")[0]
            dates = [
                w[2]
                for w in weather_rows
                if "et0_in" in header and "precip_in" in header
            ]
        expected += [
            (site_id, position, date) for position, date in enumerate(sorted(dates), 1)
        ]
    model_df = queries.model_dataset_from_files(spark, data_dir)
    assert collect_sorted_rows(model_df, "site_id", "position", "date") == expected


def test_sample_audit_counts_rows_and_missing_measure_columns(spark, data_dir, duck):
    layouts = {layout.file_name: layout for layout in (WEATHER_FILE, IRRIGATION_FILE)}
    expected = []
    for site_id, name, content in duck.sql(
        "FROM site_files ORDER BY site_id, file_name"
    ).fetchall():
        if name not in layouts:
            continue
        if (rows := read_with_pandas(site_id, content, layouts[name])) is None:
            expected.append((site_id, name, None, None))
            continue
        missing = set(MEASURES) - set(pd.read_csv(io.StringIO(content)))
        expected.append(
            (site_id, name, len(rows), len(missing) if name == "weather.csv" else 0)
        )
    assert (
        collect_sorted_rows(queries.site_file_audit(spark, data_dir).drop("status"))
        == expected
    )

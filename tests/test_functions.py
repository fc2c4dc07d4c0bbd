"""Test column expressions against Python reference results. Malformed inputs are synthetic."""

import csv
import io
import json
import math
import statistics
from datetime import datetime, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, array_size, struct

from moodtape import schemas
from moodtape.functions import (
    documents,
    hours,
    numbers,
    object_keys,
    stats,
    text,
    times,
)
from tests.rows import at, collect_sorted_rows, table


def evaluate(spark, expression, data_type: str, values: list) -> list:
    df = table(spark, f"place int, value {data_type}", enumerate(values))
    return [
        result for _, result in collect_sorted_rows(df, "place", expression("value"))
    ]


def check(spark, expression, data_type: str, cases: dict) -> None:
    assert evaluate(spark, expression, data_type, list(cases)) == list(cases.values())


def test_parse_time_accepts_only_complete_valid_iso_timestamps(spark):
    invalid = [
        None,
        "",
        "2025-11-25",
        "2025-11-25T21:00",
        "2025-02-29T00:00:00",
        "1764104400",
    ]
    invalid += [
        "2025-11-25T24:00:00",
        " 2025-11-25T21:00:00",
        "2025-11-25T21:00:00.1234567",
    ]
    invalid += ["2025-11-25T21:00:00+24:00", "2025-02-29T21:00:00+20:00"]
    cases = {
        "2025-11-25T21:00:00": at("21:00"),
        "2025-11-25 21:00:00.5Z": at("21:00:00.500"),
        "2025-11-26T02:30:00+05:30": at("21:00"),
        "2025-11-26T20:59:00+23:59": at("21:00"),
        "2025-11-25T02:30:00-18:30": at("21:00"),
        "2025-03-09T02:30:00": at("2025-03-09 02:30"),
    }
    check(spark, times.parse_time, "string", cases | dict.fromkeys(invalid))


def test_epoch_seconds_round_to_nearest_microsecond(spark):
    cases = {0.0: at("1970-01-01 00:00"), 1764104400.9999997: at("21:00:01")}
    invalid = dict.fromkeys([None, -1.0, 253402300800.0, math.nan, math.inf])
    check(spark, times.from_epoch, "double", cases | invalid)


@given(st.lists(st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)), min_size=1))
def test_timestamp_formatting_matches_python(spark, timestamps):
    timestamps = [*timestamps, datetime(2025, 3, 9, 2, 30), datetime(2025, 11, 2, 4)]

    def format_timestamps(column):
        return array(
            times.format_iso_timestamp(column),
            times.format_snapshot_timestamp(column),
            object_keys.hour_path(column),
        )

    utc_timestamps = [ts.replace(tzinfo=timezone.utc) for ts in timestamps]
    assert evaluate(spark, format_timestamps, "timestamp", utc_timestamps) == [
        (
            f"{ts.isoformat()}+00:00",
            ts.isoformat(timespec="microseconds"),
            f"{ts:%Y/%m/%d/%H}",
        )
        for ts in timestamps
    ]


def test_parses_source_and_hour_from_object_keys(spark):
    cases = {
        "raw/reddit/a/2025/11/25/21/x.json": ("reddit/a", at("21:00")),
        "raw/2024/01/01/01/2025/11/25/21/": ("2024/01/01/01", at("21:00")),
        "raw/2025/11/25/21/x.json": (None, at("21:00")),
        "raw/a/2025/11/31/21/x.json": ("a", None),
        "raw/a/2025/11/25/21/more/x.json": (None, None),
    }

    def parse_key(column):
        return struct(
            object_keys.parse_key_source(column), object_keys.parse_key_hour(column)
        )

    check(spark, parse_key, "string", cases)


def test_text_functions_handle_unicode_whitespace_and_letters(spark):
    check(
        spark, text.strip, "string", {" \ta b\n\u3000": "a b", " ": "", "a\nb": "a\nb"}
    )
    check(spark, text.is_blank, "string", {None: True, "  \n": True, " .": False})
    check(
        spark,
        text.words,
        "string",
        {"Naïve2x_𝐀b😀c": ("naïve", "x", "𝐀b", "c"), None: None},
    )
    check(
        spark, text.title_cased, "string", {"ab c-d2x": "Ab C-D2X", "éa": "Éa", "": ""}
    )
    check(
        spark,
        text.capitalized,
        "string",
        {"vERY GOOD": "Very good", "": "", None: None},
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    invalid = dict.fromkeys(
        [None, "", "NaN", "inf", "1e999", "1d", " 1", "0x10", "1,000"]
    )
    decimals = {"-1.5E-3": -0.0015, "+.5": 0.5, "7": 7.0}
    check(spark, numbers.parse_number, "string", decimals | invalid)


@given(
    st.lists(st.floats(-1e12, 1e12) | st.integers(-9999, 9999).map(lambda n: n / 1000))
)
def test_number_formatting_matches_python(spark, values):
    values = [*values, 2.675, 0.125, -0.001, 1234.5, 0.005]
    assert evaluate(spark, numbers.money_text, "double", values) == [
        f"{v:,.2f}" for v in values
    ]
    assert evaluate(spark, numbers.score_text, "double", values) == [
        f"{v:.2f}" for v in values
    ]


def test_sentiment_thresholds_are_inclusive(spark):
    cases = {0.2: "positive", -0.2: "negative", 0.19: "neutral", None: "neutral"}
    check(spark, stats.mood, "double", cases)


def test_correlation_with_constant_column_is_null_across_partitions(spark):
    rows = [(0.1, float(n), float(n * n)) for n in range(99)] + [(5.0, None, 1.0)]
    df = table(spark, "flat double, x double, y double", rows).repartition(7)
    constant_corr, xy_corr = df.agg(
        stats.pearson("flat", "x"), stats.pearson("x", "y")
    ).first()
    assert constant_corr is None
    assert xy_corr == pytest.approx(
        statistics.correlation(range(99), [n * n for n in range(99)])
    )
    assert df.dropna().agg(stats.mean_price("flat")).first()[0] == 0.1


def test_json_parsing_matches_python_on_mutated_documents(spark):
    originals = [
        '{"id":"a\\"]}","upvotes":3,"x":[{}]}',
        '[{"id":"a"}, {"upvotes":"x","id":"b"}]',
    ]
    bodies = [
        original[:offset] + inserted + original[offset + num_removed :]
        for original in originals
        for offset in range(len(original) + 1)
        for inserted in ["", ",", "]", "}", "{}", ",{}", "null,", '"', "]]", "],["]
        for num_removed in (0, 1, 99)
    ]

    def get_expected_count(body: str):
        try:
            document = json.loads(body)
        except ValueError:
            return None
        records = document if isinstance(document, list) else [document]
        return (
            len(records)
            if all(isinstance(record, dict) for record in records)
            else None
        )

    def count_records(column):
        return array_size(documents.parse_json_records(column, schemas.POST))

    actual = evaluate(spark, count_records, "string", bodies)
    assert [
        (body, count)
        for body, count in zip(bodies, actual)
        if count != get_expected_count(body)
    ] == []


@given(st.lists(st.lists(st.text('a ,"é\\'), min_size=1), min_size=1))
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([*records, ['"' * 20_000, "x" * 20_000]])
    *actual, long_record = evaluate(
        spark, documents.csv_fields, "string", buffer.getvalue().splitlines()
    )
    assert actual == [tuple(field or None for field in record) for record in records]
    assert long_record == ('"' * 20_000, "x" * 20_000)


@pytest.mark.parametrize("step", [1, 2, 40])
def test_hour_filter_selects_exactly_the_requested_hours(spark, step):
    all_hours = hours.hour_range(at("00:30"), at("2025-11-29 23:10"))
    df = table(
        spark, "time timestamp", [(hour.replace(minute=59),) for hour in all_hours]
    )
    target_hours = all_hours[3:100:step]
    assert (
        hours.collect_distinct_hours(
            df.where(hours.in_hours("time", target_hours)), "time"
        )
        == target_hours
    )


def test_hours_glob_collapses_full_day_to_day_directory():
    target_hours = hours.hour_range(at("23:00"), at("2025-11-27 00:00"))
    glob_pattern = hours.build_hours_glob(target_hours, hours.PLAIN_PATH_FORMAT)
    assert glob_pattern == "{2025/11/25/23,2025/11/26,2025/11/27/00}"
    with pytest.raises(ValueError, match="before the first"):
        hours.hour_range(at("21:00"), at("20:00"))

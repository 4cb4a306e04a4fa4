"""Tests for parsing raw text and deriving event dates. All lines, including malformed ones, are synthetic."""

import csv
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.functions.calendar import local_date, local_hour
from footfall.functions.text import parse_integer
from footfall.operators import counts
from footfall.operators.parsing import parse_csv, validate_lines
from footfall.schema import EVENT_COLUMNS
from footfall.session import session_settings
from footfall.window import DEFAULT_WINDOW, BusinessWindow
from tests.support import assert_same_rows, make_df, collect_sorted_rows

FIELD_STRATEGY = st.one_of(
    st.integers(-(2**64), 2**64).map(str),
    st.text("0017+-. \t\x0b７e_", max_size=5),
    st.just("pv"),
)


def lines(spark, *texts: str):
    return make_df(spark, [(text,) for text in texts], "line string")


def parse_long(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"[ \t]*[+-]?[0-9]+[ \t]*", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def test_default_window_spans_nine_local_days():
    assert (DEFAULT_WINDOW.start_ts, DEFAULT_WINDOW.end_ts) == (
        1_511_539_200,
        1_512_316_799,
    )
    assert len(DEFAULT_WINDOW.dates) == 9 and DEFAULT_WINDOW.without_last(
        2
    ).last_date == date(2017, 12, 1)
    with pytest.raises(ValueError, match="before it starts"):
        BusinessWindow.between("2017-12-03", "2017-11-25")


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai", "America/Los_Angeles"])
def test_local_date_uses_fixed_utc_offset_in_any_session_timezone(spark, zone):
    expected = [
        (-62_135_596_800, "0001-01-01", 8),
        (-12_219_724_800, "1582-10-10", 8),
        (-28_801, "1969-12-31", 23),
        (-28_800, "1970-01-01", 0),
        # 23:50 at UTC+8, during a summer when Asia/Shanghai observed daylight saving time.
        (615_657_000, "1989-07-05", 23),
        (1_511_711_999, "2017-11-26", 23),
        (1_511_712_000, "2017-11-27", 0),
        (253_402_271_999, "9999-12-31", 23),
        (253_402_272_000, None, 0),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamps_df = make_df(spark, [row[:1] for row in expected], "ts bigint")
        assert (
            collect_sorted_rows(timestamps_df.select("ts", local_date(), local_hour()))
            == expected
        )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(FIELD_STRATEGY, min_size=100, max_size=200))
def test_parse_integer_matches_reference_parser(spark, texts):
    parsed_df = lines(spark, *texts).select("line", parse_integer(F.col("line")))
    assert_same_rows(parsed_df, [(text, parse_long(text)) for text in texts])


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            FIELD_STRATEGY | FIELD_STRATEGY.map('"{}"'.format) | st.just('"1,""2"'),
            max_size=7,
        ),
        min_size=40,
    )
)
def test_permissive_parsing_matches_stdlib_csv_reader(spark, records):
    texts = [",".join(record) for record in records]
    expected = []
    for record in csv.reader(text for text in texts if text.strip(" \t")):
        user, item, category, behavior, ts = (record + [""] * 5)[:5]
        expected.append(
            (
                parse_long(user),
                parse_long(item),
                parse_long(category),
                behavior or None,
                parse_long(ts),
            )
        )
    assert_same_rows(parse_csv(lines(spark, *texts)).select(*EVENT_COLUMNS), expected)


def test_parse_csv_tolerates_unbalanced_quotes_and_very_long_lines(spark):
    texts = ['"1,2,3,pv,5', '1,2"x,3,pv,5', '"', '"1",2,3,pv,5' + ",x" * 50_000]
    parsed_df = parse_csv(lines(spark, *texts))
    assert parsed_df.count() == len(texts)
    assert collect_sorted_rows(
        parsed_df.filter(F.length("line") > 99).select(*EVENT_COLUMNS)
    ) == [(1, 2, 3, "pv", 5)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_validate_lines_reports_first_failed_check(spark, ansi):
    expected = {
        "41,52,63,pv,1511683200": "ok",
        ' "41",,x,buy, +1511683200\t': "ok",
        "": "field_count",
        "41,52,63": "field_count",
        "41,52,63,pv,1511683200,": "field_count",
        "41,52,63,swipe,soon": "behavior",
        "41,52,63, pv,1511683200": "behavior",
        "41,52,63,pv,soon": "ts_not_integer",
        "41,52,63,pv,1511683200000": "ts_range",
        f"41,52,63,pv,{2**63 - 1}": "ts_range",
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        validated_rows = validate_lines(lines(spark, *expected)).collect()
    assert {row.line: row.status for row in validated_rows} == expected
    assert {row[2:] for row in validated_rows} == {
        (41, 52, 63, "pv", 1_511_683_200, "2017-11-26"),
        (None, None, None, "buy", 1_511_683_200, "2017-11-26"),
        (None,) * 6,
    }


def test_daily_counts_ignore_ids_and_user_counts_ignore_timestamps(spark):
    lines_df = lines(
        spark,
        *("7,1,1,pv,1511683200", "007,1,1,pv,1511683200", ",1,1,buy,1511683200"),
        *("8,1,1,pv,1511712000", "8,1,1,cart,never", "9,1,1,swipe,1511712000", "9,1,1"),
    )
    expected_daily_counts = [
        ("2017-11-26", "buy", 1),
        ("2017-11-26", "pv", 2),
        ("2017-11-27", "pv", 1),
    ]
    assert collect_sorted_rows(counts.count_by_day(lines_df)) == expected_daily_counts
    assert collect_sorted_rows(counts.count_by_user(lines_df)) == [
        (7, 2, 0, 0, 0),
        (8, 1, 1, 0, 0),
    ]

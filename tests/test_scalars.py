"""Tests for number, timestamp and version parsing, and for date arithmetic."""

from datetime import date, datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from fleetpulse.functions import dates, scalars, versions
from tests.support import AS_OF, apply_to_texts, parse_utc, make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("either_ansi_mode")


def test_integer(spark):
    invalid_inputs = [
        "",
        " 1",
        "1 ",
        "1\n",
        "+1",
        "1.0",
        "1e3",
        "१",
        "-",
        str(2**63),
        None,
    ]
    cases = {
        "007": 7,
        "-0": 0,
        str(-(2**63)): -(2**63),
        **dict.fromkeys(invalid_inputs),
    }
    assert apply_to_texts(spark, scalars.integer, cases) == cases


def test_number(spark):
    cases = {
        "1.5": 1.5,
        "-2": -2.0,
        "1.2E7": 1.2e7,
        "NaN": None,
        "1d": None,
        " 1": None,
    }
    assert apply_to_texts(spark, scalars.number, cases) == cases


def test_revision(spark):
    cases = {"12-ab": 12, "7b-1": 7, "draft": 0, "-3": 0, "": 0, None: 0}
    assert apply_to_texts(spark, scalars.revision, cases) == cases


def test_epoch_instant(spark):
    cases = {
        "-1": parse_utc("1969-12-31T23:59:59.999"),
        "253402300799999": parse_utc("9999-12-31T23:59:59.999"),
        "253402300800000": None,
        "-62135596800001": None,
        str(2**63 - 1): None,
        " 5": None,
        "soon": None,
    }
    assert apply_to_texts(spark, scalars.epoch_instant, cases) == cases


def test_iso_instant(spark):
    invalid_inputs = [
        "2024",
        "2024-1-5",
        "10:00:00",
        "now",
        "2024-02-30T00:00:00Z",
        "0000-01-01",
    ]
    cases = {
        "2024-01-05T23:30:00.25-05:00": parse_utc("2024-01-06T04:30:00.25"),
        "2024-01-05T10:00:00+0545": parse_utc("2024-01-05T04:15"),
        "2024-01-05T10:00Z": parse_utc("2024-01-05T10:00"),
        "2024-01-05T10:00:00": parse_utc("2024-01-05T10:00"),
        "2024-01-05": parse_utc("2024-01-05"),
        "9999-12-31T23:00:00-05:00": None,
        **dict.fromkeys(invalid_inputs),
    }
    assert apply_to_texts(spark, scalars.iso_instant, cases) == cases


def test_written_date_ignores_utc_offset(spark):
    cases = {
        "2024-01-05T23:30:00-05:00": date(2024, 1, 5),
        "2024-01-05 and more": date(2024, 1, 5),
        **dict.fromkeys(
            ["unknown", "2023-13-40T00:00:00Z", "2024-1-5", "0000-01-01", "2024"]
        ),
    }
    assert apply_to_texts(spark, scalars.written_date, cases) == cases


def test_stable_releases_compare_numerically_by_component(spark):
    below = ["3.9.0", "03.011.99", "2.100.0", "3.11." + "9" * 25]
    not_below = ["3.12.0", "3.100.0", "3.9.0-beta.1", "3.9", "3.9.0\n", "nightly", None]
    cases = {**dict.fromkeys(below, True), **dict.fromkeys(not_below, False)}
    actual = apply_to_texts(
        spark, lambda v: versions.is_plain_release_below(v, (3, 12, 0)), cases
    )
    assert actual == cases


def test_lookback_bounds():
    assert dates.to_utc_date(AS_OF, 60) == date(2023, 12, 2)
    assert dates.first_full_day(AS_OF, 60) == date(2023, 12, 3)
    assert dates.first_full_day(datetime(2024, 1, 31), 60) == date(2023, 12, 2)
    assert dates.to_utc_date(datetime.fromisoformat("2024-02-01T01:00+03:00")) == date(
        2024, 1, 31
    )


@pytest.mark.parametrize("end", [datetime(2024, 1, 31), datetime(2023, 3, 1)])
def test_calendar_age_matches_sql(spark, end):
    timestamps = [end + timedelta(hours=hours) for hours in range(-8000, 8000, 20)]
    sql = (
        "SELECT round(epoch(age(?, t)) / 86400)::INT FROM unnest(?) AS u(t) ORDER BY t"
    )
    expected = [days for (days,) in duckdb.execute(sql, [end, timestamps]).fetchall()]
    df = make_df(spark, "t timestamp", zip(timestamps))
    ages = collect_sorted_rows(df.select("t", dates.calendar_age_days(F.col("t"), end)))
    assert [days for _, days in ages] == expected


def test_calendar_age_counts_a_year_as_365_and_a_quarter_days(spark):
    cases = {"2023-12-15": 46, "2020-01-31": 1461, "2026-01-31": -731, None: None}

    def compute_age_days(text):
        return dates.calendar_age_days(text.cast("timestamp"), datetime(2024, 1, 31))

    assert apply_to_texts(spark, compute_age_days, cases) == cases

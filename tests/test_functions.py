"""Edge-case tests for the column expressions."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.frames import create_dataframe
from tests.support.tables import day
from tillwatch import DEFAULT_SETTINGS
from tillwatch.functions import dates, numbers, text


@pytest.fixture
def assert_maps(spark):
    def assert_mapping(function, expected: dict, data_type: str = "string") -> None:
        input_df = create_dataframe(
            spark, f"value {data_type}", [(value,) for value in expected]
        )
        assert (
            dict(input_df.select("value", function(F.col("value"))).collect())
            == expected
        )

    return assert_mapping


def test_parse_day_first_requires_exact_format_and_valid_date(assert_maps):
    valid = {
        "3/2/2024": day("2024-02-03"),
        "03/02/2024": day("2024-02-03"),
        "29/2/2024": day("2024-02-29"),
    }
    invalid = [
        "29/2/2023",
        "0/1/2024",
        "1/13/2024",
        "1/1/24",
        "1/1/0000",
        "2024-02-03",
        "",
        None,
    ]
    malformed = [
        " 3/2/2024",
        "3/2/2024 ",
        "3/2/2024\n",
        "3/2/2024 10:30",
        "\u0663/2/2024",
    ]
    assert_maps(dates.parse_day_first, valid | dict.fromkeys(invalid + malformed))


def test_month_of_text(assert_maps):
    valid = dict.fromkeys(["2024-02", "2024-02-29", "9/2/2024"], "2024-02")
    assert_maps(
        dates.month_of_text,
        valid | dict.fromkeys(["2024-13", "2024-2", "2023-02-29", "2024-02-1"]),
    )


def test_hour_start_ignores_daylight_saving_time(assert_maps, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    assert_maps(
        dates.hour_start,
        {datetime(2023, 3, 12, 2, 30): datetime(2023, 3, 12, 2)},
        "timestamp_ntz",
    )


def test_week_end_date(assert_maps):
    sunday = day("2024-01-28")
    expected = {
        day("2024-01-14"): day("2024-01-14"),
        day("2024-01-15"): day("2024-01-21"),
    }
    assert_maps(lambda date: dates.week_end_date(date, sunday), expected, "date")


def test_add_months_clamps_to_month_end():
    assert dates.add_months(day("2024-05-31"), -3) == day("2024-02-29")
    assert dates.add_months(day("2024-01-31"), -3) == day("2023-10-31")


def test_date_ranges_derived_from_settings():
    assert (DEFAULT_SETTINGS.window.first, len(DEFAULT_SETTINGS.window)) == (
        day("2024-01-21"),
        8,
    )
    assert len(DEFAULT_SETTINGS.run_dates) == 355
    assert DEFAULT_SETTINGS.weekly_run_dates.first == day("2023-02-12")
    assert not DEFAULT_SETTINGS.on(day("2023-02-03")).run_dates


def test_percent_matches_scaled_half_even_rounding(spark):
    percentages_df = spark.range(4_001).select(numbers.percent("id", F.lit(4_000)))
    expected = np.rint(np.arange(4_001) / 4_000 * 100 * 100) / 100
    assert percentages_df.toArrow().column(0).to_pylist() == expected.tolist()


def test_ceil_div_is_exact(assert_maps):
    quotients = {2**62 + 1: 2**61 + 1, 4: 2, 0: 0, -3: -1}
    assert_maps(lambda value: numbers.ceil_div(value, 2), quotients, "bigint")


def test_parse_whole_number(assert_maps):
    valid = {"12": 12, " -3 ": -3, "12.00": 12, str(2**63 - 1): 2**63 - 1}
    invalid = ["12.", "12.5", "1,200", "+1", "1e3", "#N/A", "7\n", "", str(2**63)]
    assert_maps(text.parse_whole_number, valid | dict.fromkeys(invalid))


def test_fold_name_only_lowercases_ascii_and_trims_spaces(assert_maps):
    assert_maps(text.fold_name, {" CAF\u00c9 X\t": "caf\u00c9 x\t"})


def test_canonical_spelling_composes_accents(assert_maps):
    assert_maps(
        text.canonical_spelling,
        {" CAFE\u0301 ": "caf\u00e9", "Shop": "shop", None: None},
    )

"""Tests for column expressions against hand-computed values. Malformed inputs are synthetic."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmart.functions import dates, serials, text


def assert_expression_results(spark, expression: Column | str, expected: dict) -> None:
    input_df = spark.createDataFrame([(value,) for value in expected], "value string")
    expression = F.expr(expression) if isinstance(expression, str) else expression
    assert dict(input_df.select("value", expression).collect()) == expected


def test_serial_date_rounds_half_up_to_nearest_day(spark):
    expected = {
        "45941": date(2025, 10, 11),
        "  045941.0 ": date(2025, 10, 11),
        "45941.4" + "9" * 40: date(2025, 10, 11),
        "45941.5": date(2025, 10, 12),
        "45942.5": date(2025, 10, 13),
        "61": date(1900, 3, 1),
        "2958465.000": date(9999, 12, 31),
    }
    assert_expression_results(spark, serials.serial_date_sql("value"), expected)


def test_invalid_serial_parses_to_null_with_error_reason(spark):
    malformed = [
        "#VALUE!",
        "45310,5",
        "+45941",
        "-1",
        "4e4",
        "45941.",
        ".5",
        "45941\n",
        "\t45941",
        "٤٥٩٤١",
        "1.2.3",
    ]
    expected_reasons = {
        **dict.fromkeys([None, "", "   "]),
        **dict.fromkeys(malformed, "not_a_serial"),
        **dict.fromkeys(
            ["0", "60.9", "2958465." + "0" * 40 + "1", "20240314", "9" * 50],
            "out_of_range",
        ),
    }
    assert_expression_results(
        spark, serials.serial_error_reason("value"), expected_reasons
    )
    assert_expression_results(
        spark, serials.serial_date_sql("value"), dict.fromkeys(expected_reasons)
    )
    assert_expression_results(
        spark, serials.serial_timestamp_sql("value"), dict.fromkeys(expected_reasons)
    )


def test_serial_timestamp_rounds_to_nearest_second(spark):
    expected = {
        "45941.75": datetime(2025, 10, 11, 18),
        "45941.00015625": datetime(2025, 10, 11, 0, 0, 14),
        "45941.999999": datetime(2025, 10, 12),
        "2958465": datetime(9999, 12, 31),
    }
    assert_expression_results(spark, serials.serial_timestamp_sql("value"), expected)


def test_counts_hour_boundaries_instead_of_elapsed_hours(spark):
    boundaries = dates.hour_boundaries_between(
        "TIMESTAMP_NTZ '2025-03-01 10:59:00'", "to_timestamp_ntz(value)"
    )
    assert_expression_results(
        spark,
        boundaries,
        {
            "2025-03-01 11:01:00": 1,
            "2025-03-01 10:00:00": 0,
            "2025-02-28 23:59:00": -11,
        },
    )


def test_weeks_start_on_monday_and_sunday_is_day_zero(spark):
    assert_expression_results(
        spark,
        dates.truncate_to_week("value"),
        {"2025-10-12": date(2025, 10, 6), "2025-10-13": date(2025, 10, 13)},
    )
    assert_expression_results(
        spark,
        dates.day_of_week("value"),
        {"2025-10-12": 0, "2025-10-11": 6, None: None},
    )


def test_normalisation_lowercases_and_trims_only_spaces(spark):
    assert_expression_results(
        spark,
        text.folded("value"),
        {" ÄB  c ": "äb  c", "\tA\n": "\ta\n", "  ": "", None: None},
    )


def test_email_domain_requires_exact_match(spark):
    non_matches = [
        "a@mail.corp.example",
        "a@notcorp.example",
        "a@corp.example.org",
        "corp.example",
        None,
    ]
    expected = {
        "a@corp.example": True,
        "a@b@corp.example": True,
        **dict.fromkeys(non_matches, False),
    }
    assert_expression_results(
        spark,
        text.has_email_domain_sql("value", ["corp.example", "it's\\odd"]),
        expected,
    )


def test_tags_are_split_normalised_and_deduplicated(spark):
    expected = {
        " KYC , log in,,kyc,": ["kyc", "log in"],
        "B,a": ["b", "a"],
        " , ": [],
        "\tx": ["\tx"],
        None: [],
    }
    assert_expression_results(spark, text.parse_tags("value"), expected)


def test_names_are_normalised_to_first_last_order(spark):
    expected = {
        "Lee,  Ann": "ann lee",
        " ANN LEE.": "ann lee",
        "A.Lee": "a lee",
        "Zoë O'Neil-Ek": "zoë oneilek",
    }
    assert_expression_results(spark, text.normalise_person_name("value"), expected)


def test_bigrams_overlap(spark):
    assert_expression_results(
        spark,
        text.extract_bigrams("value"),
        {"ab c de": ["ab c", "c de"], "ab": [], "": []},
    )

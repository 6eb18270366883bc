"""Test the string parsers and the column expressions built on them. All corrupted values are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests import brute_force
from tests.conventions import NULL_MARKERS
from tests.support import create_df, collect_sorted_rows, settings
from wardlight.functions import cells, clinical, dates, numeric


def evaluate(spark, expression, values: list) -> list:
    df = create_df(spark, place=range(len(values)), value=values)
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("place", expression(F.col("value")).alias("result"))
        )
    ]


def generate_corrupted_samples(
    samples: list[str], count: int = 4000
) -> list[str | None]:
    """Return a null, the samples, and ``count`` copies with up to two characters replaced, inserted or deleted."""
    rng, texts = random.Random(7), [None, *samples]
    for text in rng.choices(samples, k=count):
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text) + 1)
            character = rng.choice(
                [
                    "",
                    *"0123456789" * 3,
                    *" \t\n+-.:/eEdTZ",
                    "\N{ARABIC-INDIC DIGIT THREE}",
                ]
            )
            text = text[:index] + character + text[index + rng.randint(0, 1) :]
        texts.append(text)
    return texts


TIMES = [
    "2024-02-29",
    "1678-01-01T00:00:00+18:00",
    "2261-12-31 23:59:59-03:30",
    "2023-03-12T02:30:00Z",
]
PARSER_CASES = {
    "number": (
        cells.read_number,
        brute_force.number,
        ["0", "1", "7.", ".5", "-4E-1", " 12 ", "1e308", "NaN", "inf"],
    ),
    "time": (cells.read_time, brute_force.time, [*TIMES, "2023-03-12 02:30:00"]),
    "date": (
        cells.read_date,
        brute_force.day,
        ["29/2/2024", "1/12/1678", " 31/03/2261", "2023-02-28"],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", PARSER_CASES)
def test_parsers_accept_exactly_the_supported_formats(spark, kind, ansi):
    parser, reference_parser, samples = PARSER_CASES[kind]
    texts = generate_corrupted_samples(samples)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(texts, evaluate(spark, parser, texts))) == {
            text: reference_parser(text) for text in texts
        }


def test_rejects_malformed_iso_timestamps(spark):
    rng, texts = random.Random(8), []
    for _ in range(20_000):
        replacements = {
            index: rng.choice("0129 -:.+TZ")
            for index in rng.sample(range(2, 19), rng.randint(1, 3))
        }
        texts.append(
            "".join(
                replacements.get(index, character)
                for index, character in enumerate("2023-01-11T01:11:11Z")
            )
        )
    assert evaluate(spark, cells.read_time, texts) == list(map(brute_force.time, texts))


def test_month_first_parsing_only_affects_slash_separated_dates(spark):
    actual = evaluate(
        spark,
        partial(cells.read_date, day_first=False),
        ["4/13/2023", "13/4/2023", "2023-04-05"],
    )
    assert actual == [date(2023, 4, 13), None, date(2023, 4, 5)]


def test_null_markers_require_exact_match(spark):
    near_misses = ["na", " NA", "None ", " ", "NAN"]
    actual = evaluate(spark, cells.null_if_missing, [*NULL_MARKERS, *near_misses])
    assert actual == [None] * len(NULL_MARKERS) + near_misses


def test_outcomes_are_trimmed_uppercased_and_mapped(spark):
    outcomes = ["\xa0expiry\t", "lama", "straße\u3000", "\u200bx", " ", None]
    actual = evaluate(spark, clinical.normalised_outcome, outcomes)
    assert actual == ["DEATH", "LEFT_AGAINST_ADVICE", "STRASSE", "\u200bX", "", None]


def test_age_bands_include_lower_bound_and_exclude_upper_bound(spark):
    actual = evaluate(
        spark,
        clinical.age_band,
        [-0.5, 0.0, 11.99, 12.0, 89.5, 90.0, 119.9, 120.0, None],
    )
    assert actual == [None, "0-11", "0-11", "12-17", "75-89", "90+", "90+", None, None]


def test_date_conversion_and_timestamp_formatting_use_utc(spark):
    texts = ["1969-12-31T23:59:59Z", "2023-03-02T23:30:00-03:00"]
    utc_dates = evaluate(
        spark, lambda col: dates.to_utc_date(cells.read_time(col)), texts
    )
    formatted = evaluate(
        spark, lambda col: dates.format_utc_timestamp(cells.read_time(col)), texts
    )
    assert utc_dates == [date(1969, 12, 31), date(2023, 3, 3)]
    assert formatted == [
        str(datetime(1969, 12, 31, 23, 59, 59)),
        str(datetime(2023, 3, 3, 2, 30)),
    ]


def test_date_keys_round_trip(spark):
    input_dates = [date(1678, 1, 1), date(2024, 2, 29), None]
    assert evaluate(spark, dates.date_key, input_dates) == [16780101, 20240229, None]
    assert (
        evaluate(
            spark, lambda col: dates.date_from_key(dates.date_key(col)), input_dates
        )
        == input_dates
    )


def test_rounded_ratio_rounds_half_to_even(spark):
    actual = evaluate(
        spark,
        lambda numerator: numeric.rounded_ratio(numerator, lit(2000), 3),
        [1, 3, 5, 1001, 1003],
    )
    assert actual == [0.0, 0.002, 0.002, 0.5, 0.502]

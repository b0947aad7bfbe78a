"""Tests for column expressions against hand-computed values. The malformed inputs are synthetic."""

import datetime
from decimal import Decimal, localcontext

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit, timestamp_micros, unix_seconds

from tagcue.functions import text
from tagcue.functions.json_text import with_parsed_json
from tagcue.functions.statistics import attracts, log_likelihood_ratio, round_half_up
from tagcue.functions.utc import utc_day, utc_hour
from tagcue.sources.pair_files import to_pairs

MESSY_TEXT = " RT @Al_b: Été\xa0PIZZA!!  --\thttp://t.example/x #No.1 \n"
CONTINGENCY_COLUMNS = ("both", "first", "second", "total")


def evaluate_expression(spark, expression):
    return spark.range(1).select(expression).first()[0]


def evaluate_statistic(spark, statistic, tables):
    counts = [
        (k11, k11 + k12, k11 + k21, k11 + k12 + k21 + k22)
        for k11, k12, k21, k22 in tables
    ]
    return [
        row[0]
        for row in spark.createDataFrame(counts, CONTINGENCY_COLUMNS)
        .select(statistic(*CONTINGENCY_COLUMNS))
        .collect()
    ]


def precise_llr(k11, k12, k21, k22):
    def sum_xlogx(*counts):
        return sum(Decimal(count) * Decimal(count).ln() for count in counts if count)

    with localcontext(prec=60):
        cell_term = sum_xlogx(k11, k12, k21, k22)
        total_term = sum_xlogx(k11 + k12 + k21 + k22)
        return float(
            2
            * (
                cell_term
                - sum_xlogx(k11 + k12, k21 + k22)
                - sum_xlogx(k11 + k21, k12 + k22)
                + total_term
            )
        )


@pytest.mark.parametrize(
    ("function", "value", "expected"),
    [
        (text.cleaned_pieces, MESSY_TEXT, ["rt", "al_b", "t", "pizza", "", "no1"]),
        (text.training_words, MESSY_TEXT, ["rt", "al_b", "t", "pizza", "no1"]),
        (text.training_words, "h.t.t.p xhttpx K", []),
        (
            text.serving_words,
            MESSY_TEXT,
            ["rt", "alb", "tpizza", "httptexamplex", "no1"],
        ),
        (text.serving_line, MESSY_TEXT, " rt alb tpizza  httptexamplex no1"),
        (
            text.training_tags,
            ["Wood_Fired!", "é", None, "None"],
            ["wood_fired", "none"],
        ),
        (text.serving_tags, ["Wood_Fired!", "É", None, ""], ["wood_fired!", "é"]),
        (text.query_words, "Hot  Pizza,\tÉ", ["hot", "", "pizza,\té"]),
        (text.without_hashtags, "#a b#c\t#d! e", " b#c\t e"),
        (text.bare_id, "tag:x,2024:17", "17"),
        (text.bare_id, "17", "17"),
        (text.id_number, "9007199254740993", 2**53 + 1),
        (text.id_number, "17\n", None),
        (text.id_number, "1" * 19, None),
    ],
)
def test_text_functions(spark, function, value, expected):
    assert evaluate_expression(spark, function(lit(value))) == expected


@pytest.mark.parametrize(
    ("terms", "expected"),
    [
        (["#Pizza"], True),
        (["oven hot"], True),
        (["cold oven"], False),
        (["piz", "!!"], False),
        (["tea", "hot"], True),
    ],
)
def test_term_match_requires_all_tokens_as_whole_words(spark, terms, expected):
    assert (
        evaluate_expression(spark, text.has_any_term(lit("Hot PIZZA, oven!"), terms))
        is expected
    )


def test_parses_only_single_well_formed_json_objects(spark):
    valid = [
        '{"a": "x"}',
        ' {"a": "x", "unknown": [{}]}\n',
        '{"a": "\\u0078", "b": null}',
    ]
    non_objects = [None, "", "null", "7", '"x"', '[{"a": "x"}]']
    malformed = [
        '{"a": "x"',
        '{"a": "x"}}',
        '{"a": "x"},{}',
        '{"a": "x",}',
        "{'a': 'x'}",
        '{"a": "x", "n": NaN}',
    ]
    malformed += [
        '{"a": "x"},{"a": "y"}]}',
        '{"a": "x"},null]} junk',
        '{"a": "x"},{}],"b":[{}',
        '{}],"_values":[{},{}',
    ]
    schema_mismatches = ['{"a": "x", "b": ""}']
    df = spark.createDataFrame(
        [[value] for value in valid + non_objects + malformed + schema_mismatches],
        "text string",
    )
    parsed = with_parsed_json(
        df, "json", "text", "struct<a: string, b: struct<c: string>>"
    ).dropna()
    assert [(row.text, row.json.a) for row in parsed.collect()] == [
        (value, "x") for value in valid
    ]


def test_pair_line_requires_two_fields_ignoring_trailing_commas(spark):
    lines = ["id,w", "id,", "a,b,,", ",x", "a,b,c", "a,,c", "", ",", "plain", '" a",b ']
    pairs = to_pairs(
        spark.createDataFrame(
            [("user-ht.csv", line) for line in lines], ["file_name", "line"]
        )
    )
    assert [(row.row_id, row.token) for row in pairs.collect()] == [
        ("id", "w"),
        ("a", "b"),
        ("", "x"),
        ('" a"', "b "),
    ]


def test_log_likelihood_ratio_matches_known_values(spark):
    expected = {
        (1, 0, 0, 1): 2.772589,
        (10, 0, 0, 10): 27.725887,
        (5, 1995, 0, 100000): 39.330522,
        (1000, 1000, 1000, 99000): 5714.932397,
        (2, 8, 8, 32): 0.0,
        (1, 9, 9, 1): 14.722568,
        (3, 0, 0, 0): 0.0,
    }
    assert evaluate_statistic(spark, log_likelihood_ratio, expected) == list(
        expected.values()
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.tuples(*[strategies.integers(0, 10**5)] * 3),
        min_size=30,
        max_size=30,
    )
)
def test_log_likelihood_ratio_is_numerically_stable_at_a_trillion_rows(spark, cells):
    tables = [(*counts, k22) for counts in cells for k22 in (0, 7, 10**12)]
    expected = [precise_llr(*table) for table in tables]
    assert evaluate_statistic(spark, log_likelihood_ratio, tables) == pytest.approx(
        expected, abs=6e-7, rel=0
    )


def test_positive_association_check_is_exact_beyond_double_precision(spark):
    n = 10**9
    tables = [(n, n - 1, n + 1, n), (n, n, n, n), (n - 1, n, n, n + 1), (9, 1, 1, 9)]
    assert evaluate_statistic(spark, attracts, tables) == [True, False, False, True]


@pytest.mark.parametrize(
    ("value", "expected"),
    [(0.1 + 0.2, 0.3), (4e-7, 0.0), (2.0000006, 2.000001), (1e300, 1e300)],
)
def test_rounding(spark, value, expected):
    assert evaluate_expression(spark, round_half_up(lit(value))) == expected


def test_utc_day_and_hour_ignore_session_time_zone(spark):
    just_before_epoch = timestamp_micros(lit(-1))
    assert evaluate_expression(spark, utc_day(just_before_epoch)) == datetime.date(
        1969, 12, 31
    )
    assert (
        evaluate_expression(spark, unix_seconds(utc_hour(just_before_epoch))) == -3600
    )

from bisect import bisect_left, bisect_right
from fractions import Fraction

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from creditloom.functions.bins import bin_index, count_below, probability_band
from creditloom.functions.keys import (
    format_number_label,
    sanitize_label,
    split_by_last_digit,
)
from creditloom.functions.rounding import (
    divide_half_even,
    percent_half_even,
    percent_half_up,
)
from creditloom.functions.sqltext import double, map_values, nested_literal
from creditloom.operators.summaries import create_summary_df


def evaluate(spark, expression, values, data_type):
    return [
        row[0]
        for row in create_summary_df(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_division_rounds_half_to_even_for_both_signs(spark):
    numerators = range(-25, 26)
    for divisor in (1, 4, 5, 10):
        actual = evaluate(
            spark, divide_half_even(F.col("x"), F.lit(divisor)), numerators, "bigint"
        )
        assert actual == [
            round(Fraction(numerator, divisor)) for numerator in numerators
        ]


def test_percentage_rounding_handles_exact_ties(spark):
    assert evaluate(
        spark, percent_half_even(F.col("x"), F.lit(20_000)), [1, 3, 201], "int"
    ) == [0.0, 0.02, 1.0]
    assert evaluate(
        spark, percent_half_up(F.col("x"), F.lit(20_000)), [1, 3, 201], "int"
    ) == [0.01, 0.02, 1.01]
    assert evaluate(spark, percent_half_even(F.lit(0), F.col("x")), [0], "int") == [
        None
    ]


def test_bin_index_assigns_edge_values_to_closed_side(spark):
    edges = [-1.5, 0.0, 0.0, 2.0, 7.0]
    values = [-9.0, -1.5, -0.0, 1.0, 2.0, 7.0, 8.0]
    assert evaluate(spark, bin_index("x", edges), values, "double") == [
        bisect_left(edges, x) for x in values
    ]
    assert evaluate(spark, bin_index("x", edges, False), values, "double") == [
        bisect_right(edges, x) for x in values
    ]
    assert evaluate(spark, bin_index("x", []), [None, 1.0], "double") == [None, 0]


def test_count_below_handles_any_array_length(spark):
    for size in (0, 1, 7, 8, 9):
        count_expr = count_below(
            F.col("x"), nested_literal(list(range(size)), "array<int>"), size
        )
        assert evaluate(spark, count_expr, range(-1, 11), "int") == [
            min(max(x, 0), size) for x in range(-1, 11)
        ]


def test_probability_bands_are_right_closed(spark):
    scores = [0.0, 0.1, 0.3, 0.7, 0.70001, 1.0, None]
    assert evaluate(spark, probability_band("x"), scores, "double") == [
        0,
        0,
        2,
        6,
        7,
        9,
        None,
    ]


def test_label_sanitization_and_number_formatting(spark):
    texts = ["In collection", "in\N{NO-BREAK SPACE}collection", "a\t b", "", None]
    assert evaluate(spark, sanitize_label("x"), texts, "string") == [
        "IN_COLLECTION",
        "IN_COLLECTION",
        "A__B",
        "",
        None,
    ]
    labels = {
        -1.0: "-1.0000",
        -0.0: "0.0000",
        -0.00001: "0.0000",
        0.03125: "0.0312",
        None: None,
    }
    assert evaluate(spark, format_number_label(F.col("x")), labels, "double") == list(
        labels.values()
    )


def test_split_by_last_digit_handles_negative_keys(spark):
    assert evaluate(spark, split_by_last_digit("x"), [16, 17, -3, -4], "bigint") == [
        "train",
        "test",
        "test",
        "train",
    ]


def test_sql_literals_round_trip_edge_case_values(spark):
    texts = ["it's", 'a"b', "back\\slash", "${spark.app.name}", "\U0001f3e6", ""]
    lookup = map_values(
        F.col("x"), {text: index for index, text in enumerate(texts)}, IntegerType()
    )
    assert evaluate(spark, lookup, [*texts, "other", None], "string") == [
        0,
        1,
        2,
        3,
        4,
        5,
        None,
        None,
    ]
    numbers = [0.1 + 0.2, -5e-324, 1e300, None]
    assert list(spark.range(1).selectExpr(*map(double, numbers)).first()) == numbers

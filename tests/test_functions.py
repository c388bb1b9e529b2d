"""Unit tests for column expressions."""

import random
from decimal import Decimal

from pyspark.sql.functions import array, col, lit, split

from formulary.functions import labels, listings, prices, text, vectors
from formulary.queries import cleaning
from tests.support import assert_matches_sql, write_data_dir


def evaluate_expression(spark, expression, inputs, data_type="string") -> dict:
    """Evaluate an expression over column ``x`` and map each input to its result."""
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return dict(zip(inputs, (row[0] for row in df.select(expression).collect())))


def test_parse_price_extracts_first_decimal_amount(spark):
    cases = {
        "4,45 €": 4.45,
        "UVP 35.00": 35.0,
        "ab 19,95 € 24,95 €": 19.95,
        "-3,50": 3.5,
        "1.299,00 €": 1.299,
    }
    cases |= dict.fromkeys(["22 €", "12,- €", "٤,٤٥", "", None])
    assert evaluate_expression(spark, prices.parse_price("x"), cases) == cases


def test_parse_price_accepts_custom_pattern(spark):
    assert evaluate_expression(
        spark, prices.parse_price("x", r"\d+(?:,\d+)?"), ["22 €"]
    ) == {"22 €": 22.0}


def test_tokenization_matches_sql_on_random_text(spark, tmp_path):
    # Generate random text from fragments that trigger the tokenization rules.
    fragments = [*"()(),,,.*|/\\%:;- \t\n\xa0\x1c125ß"]
    fragments += ["Ingredients", "inci", "aqua", "(Eau", "Water", "CI ", "ppm", "Urea"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(4000)]
    details = [
        {"url": str(i), "ingredients": raw_text} for i, raw_text in enumerate(texts)
    ]
    data_dir = write_data_dir(tmp_path, premium_details=details)
    for query in (
        cleaning.split_ingredient_text,
        cleaning.tokenize_ingredient_lists,
        cleaning.dropped_token_report,
    ):
        assert_matches_sql(query(spark, data_dir), data_dir, query.__name__)


def test_normalize_whitespace_strips_unicode_whitespace(spark):
    cases = {
        "\xa0a\nb\t": "a b",
        "\N{IDEOGRAPHIC SPACE}\n": None,
        "\x1ca": "\x1ca",
        None: None,
    }
    assert evaluate_expression(spark, text.normalize_whitespace("x"), cases) == cases


def test_clean_product_name_strips_brand_and_review_count(spark):
    cases = {
        "Basic\nDay Cream\n(480)": "Day Cream",
        "Day Cream (50 ml)": "Day Cream (50 ml)",
        "Basics for you": "s for you",
        "basic Cream": "basic Cream",
        "Basic": None,
        None: None,
    }
    assert (
        evaluate_expression(
            spark, listings.clean_product_name(col("x"), lit("Basic")), cases
        )
        == cases
    )


def test_parse_rating_requires_decimal_rating_and_digits_only_count(spark):
    cases = {
        "4,6 von 5 Sternen bei 480 Bewertungen": ["4.6", "480"],
        "4.6\xa0von\xa05": ["4.6", None],
        "5 von 5 Sternen bei 1.204 Bewertungen": [None, None],
    }
    assert (
        evaluate_expression(
            spark, array(*listings.parse_rating(lit(""), col("x"))), cases
        )
        == cases
    )


def test_pick_product_url_skips_cart_and_wishlist_links(spark):
    cases = {"/cart/add  /p/1.html": "root/p/1.html", "http://a/b /c": "http://a/b"}
    cases |= {"/wishlist": None, "/Cart": "root/Cart"}
    assert (
        evaluate_expression(
            spark, listings.pick_product_url(split("x", " "), "root"), cases
        )
        == cases
    )


def test_to_decimal4_rounds_half_away_from_zero(spark):
    cases = {
        0.00015: Decimal("0.0002"),
        4.45: Decimal("4.45"),
        float("nan"): None,
        1e14: None,
        None: None,
    }
    assert (
        evaluate_expression(spark, prices.to_decimal4(col("x")), cases, "double")
        == cases
    )


def test_label_formatting(spark):
    amount = prices.to_decimal4(col("x"))
    savings = {
        77.0: "Save €77.00",
        -15.0: "+€15.00",
        0.0: "+€0.00",
        1234.565: "Save €1234.57",
        None: None,
    }
    assert (
        evaluate_expression(spark, labels.format_savings(amount), savings, "double")
        == savings
    )
    assert evaluate_expression(
        spark, labels.match_percent(amount), [0.29, 0.781], "double"
    ) == {0.29: 28, 0.781: 78}
    assert evaluate_expression(
        spark, labels.format_integer(col("x")), [2.5, 3.5], "double"
    ) == {2.5: "2", 3.5: "4"}


def test_vector_expressions(spark):
    terms = lit([1, 4, 7])
    weights = lit([12.0, 4.0, 3.0])
    dot_product = vectors.dot_product(
        terms, weights, lit([2, 4, 7]), lit([9.0, 0.5, 2.0])
    )
    assert tuple(
        spark.range(1).select(vectors.suffix_norms(weights), dot_product).first()
    ) == ([13.0, 5.0, 3.0], 8.0)

"""Tests for models and sketches, using held-out accuracy and dense linear algebra as a reference."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from formulary.queries import changes, ingredients
from tests.support import records, run_sql, read_records, write_data_dir

N_ROLES, N_SUBSTITUTES = 12, 3


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def load_weight_matrix(data_dir: str) -> pd.DataFrame:
    weights_pdf = run_sql(data_dir, "product_vectors").to_pandas()
    return weights_pdf.pivot(
        index="product_id", columns="ingredient", values="weight"
    ).fillna(0.0)


@pytest.fixture(params=["sample", "awkward"])
def any_dir(request, data_dir, awkward_dir) -> str:
    return data_dir if request.param == "sample" else awkward_dir


@pytest.fixture(scope="module")
def roles_dir(tmp_path_factory) -> str:
    """Write synthetic formulas with five ingredient roles, each filled by one of three substitutes."""
    rng = random.Random(0)
    recipes = [(0, 1, 2, 3, 4), (5, 6, 7, 8, 9), (10, 11, 0, 1, 2), (3, 8, 1, 6, 11)]
    rows = [
        {"product_id": f"p{i}", "source": source, "brand": source, "position": position}
        | {"ingredient": f"ROLE {role} NO {rng.randrange(N_SUBSTITUTES)}"}
        for i, source in enumerate(["premium"] * 380 + ["budget"] * 20)
        for position, role in enumerate(recipes[i % len(recipes)], 1)
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("roles"), ingredient_rows=rows + rows[:9]
    )


def test_approx_brand_profile_is_within_tolerance(spark, any_dir):
    silver_pdf = pd.DataFrame(read_records(any_dir, "ingredient_rows"))
    brand_groups = silver_pdf.groupby(["source", silver_pdf.brand.str.upper()])
    actual_pdf = (
        table(ingredients.approx_brand_profile(spark, any_dir))
        .set_index(["source", "brand"])
        .sort_index()
    )
    assert actual_pdf.n_rows.to_dict() == brand_groups.size().to_dict()
    exact_counts = brand_groups[["product_id", "ingredient"]].nunique()
    np.testing.assert_allclose(
        actual_pdf[["n_products", "n_ingredients"]], exact_counts, rtol=0.05
    )


def test_approx_price_quantiles_are_within_tolerance(spark, any_dir):
    drops_pdf = pd.DataFrame(read_records(any_dir, "catalog_drops")).drop_duplicates(
        "record_id"
    )
    drops_pdf["amount"] = (
        drops_pdf.price.str.extract(r"([0-9]+[.,][0-9]+)")[0]
        .str.replace(",", ".")
        .astype(float)
    )
    prices_by_drop = dict(
        [*drops_pdf.query("amount > 0").groupby(["source", "drop_date"]).amount]
    )
    actual = records(changes.approx_price_quantiles(spark, any_dir))
    assert Counter(
        (row["source"], row["drop_date"]) for row in actual
    ) == dict.fromkeys(prices_by_drop, 5)
    for row in actual:
        amounts = prices_by_drop[row["source"], row["drop_date"]]
        quantile = row["percentile"] / 100
        assert row["n_priced"] == len(amounts) and row["price_eur"] in set(amounts)
        assert (amounts < row["price_eur"]).mean() <= quantile + 0.01
        assert (amounts <= row["price_eur"]).mean() >= quantile - 0.01

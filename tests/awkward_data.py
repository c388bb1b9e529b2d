"""Small test tables with edge cases and skewed keys. All values, including malformed ones, are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.support import write_data_dir

BRANDS = [
    "Lux",
    "LUX",
    " Lux",
    "Opal",
    "Basic",
    "Basic",
    "Basic",
    "Süße",
    "SÜSSE",
    "Daily\t",
    "",
    " ",
    None,
]
NAMES = [
    'Night "Repair"',
    "Day; Cream",
    "back\\slash\\",
    "two\nlines",
    "Glow 100%",
    "a_b",
    "Éclair",
    "",
    " ",
    None,
]
PRICES = [
    "4,45 €",
    "9,90 €",
    "8,91 €",
    "8,92 €",
    "11.00",
    "22 €",
    "12,- €",
    "1.299,00 €",
    "0,00 €",
    "-3,50",
]
PRICES += ["ab 19,95 € 24,95 €", "gratis", "\xa0", "", None]
BASE_PRICES = [
    "97,90 € / 100 ml",
    "0,05 l (1.650,00\xa0€ je 1 l)",
    "3,10 € je 1 kg",
    "2,50 €/10 g",
    "7,00 € / 1 l",
]
BASE_PRICES += ["0,00 € / 1 l", "1,00 € / 0 ml", "5,00 € / 1 L", "", None]
LABELS = [
    "",
    "",
    "",
    "Ingredients: ",
    "\tIngredients, INCI: ",
    "INCI ",
    "ingredients / Zutaten: inci: ",
]
WORDS = [
    "Water",
    "Aqua (Water)",
    "Eau",
    "Glycerin",
    "glycerin",
    "Urea 5%",
    "Urea",
    "Mica",
    "Talc",
    "Retinol",
    "Gold",
]
WORDS += [
    "1,2-Hexanediol",
    "1,2,3-Triol",
    "Caprylic/Capric Oil",
    "Shea (Nut) Butter",
    "Extract (Leaf, Root)",
    "Ab",
]
WORDS += [
    "CI 77891",
    "naturlich",
    "Süßholz",
    "(Batch 1) 5%",
    "Zinc 0.5%",
    "Anna's Blend",
    "/x",
    "Squalane",
    "PEG-100",
]
SEPARATORS = [", ", ",", " • ", ". ", " |\n", "*,\xa0", ",,"]
INGREDIENTS = [
    "GLYCERIN",
    "UREA",
    "MICA",
    "TALC",
    "RETINOL",
    "SQUALANE",
    "ZINC",
    "GOLD",
    "SILK",
    "CLAY",
    "ÖL",
    "WAX",
]
TYPOS = ["GLYCERINE", "LYCERIN", "UREÄ", "MIKA", "OL", "URAE", "TALK", ""]


def write_edge_case_data(data_dir: Path, seed: int = 0) -> str:
    """Write a data directory containing every table except shop pages and uploads."""
    rng = random.Random(seed)
    return write_data_dir(
        data_dir,
        **_bronze_tables(rng),
        catalog_drops=_catalog_drops(rng),
        ingredient_rows=silver_rows(rng),
        match_rows=gold_rows(rng),
        ingredient_synonyms=[
            {"spelling": old, "preferred": new} for old, new in _synonyms().items()
        ],
        saved_searches=_saved_searches(),
    )


def random_ingredient_text(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice([None, "", " ", "\t", "***", "Ingredients \t"])
    if rng.random() < 0.25:
        return "Aqua, Glycerin, Urea, Mica"
    return rng.choice(LABELS) + "".join(
        word + rng.choice(SEPARATORS) for word in rng.choices(WORDS, k=6)
    )


def _url(rng: random.Random, n_urls: int) -> str:
    url = f"https://shop.example/{0 if rng.random() < 0.2 else rng.randrange(n_urls)}"
    return rng.choice([url] * 12 + [f" {url} ", f"{url}\t", url.upper(), "", "  "])


def _bronze_tables(rng: random.Random) -> dict[str, list[dict]]:
    def make_row() -> dict:
        return {
            "url": _url(rng, 30),
            "product_url": rng.choice([_url(rng, 30)] * 9 + [None]),
            "brand": rng.choice(BRANDS),
            **dict.fromkeys(["series", "name", "product_name"], rng.choice(NAMES)),
            "product_type": rng.choice(["Cream", " Cream\xa0", "Serum", "", None]),
            "subcategory": rng.choice(["Day", "Day", "day", "Night ", ""]),
            "price": rng.choice(PRICES),
            "uvp_price": rng.choice(PRICES),
            "base_price": rng.choice(BASE_PRICES),
            "rating": rng.choice(
                ["4.6", " 4.6 ", "5", "3.9", "0", "4,6", "nan", "5.1", "4.6\n", None]
            ),
            "review_count": rng.choice(
                ["20", "480.0", "480", "19.9", "77", "(12)", "9" * 25, None]
            ),
            "gtin": rng.choice(
                [f"0{rng.randrange(70)}", f"{rng.randrange(70)}\xa0", "", None]
            ),
            "dan": rng.choice([str(rng.randrange(70)), None]),
            "ingredients": random_ingredient_text(rng),
        }

    row_counts = {
        "premium_listings": 30,
        "premium_details": 25,
        "budget_listings": 80,
        "budget_details": 30,
    }
    tables = {
        name: [make_row() for _ in range(n_rows)] for name, n_rows in row_counts.items()
    }
    return {name: rows + rows[:3] for name, rows in tables.items()}


def _catalog_drops(rng: random.Random) -> list[dict]:
    rows = []
    for record_id in rng.sample(range(-50, 1500), 260):
        week_offset = timedelta(weeks=rng.choice([0, 1, 2, 4]))
        rows.append(
            {
                "record_id": record_id,
                "source": rng.choice(["premium", "budget", "budget"]),
                "drop_date": date(2025, 3, 3) + week_offset,
                "arrived_at": datetime(2025, 3, 3, tzinfo=UTC)
                + week_offset
                + timedelta(days=rng.uniform(0, 30)),
                "product_url": rng.choice([_url(rng, 14)] * 20 + [None]),
                "brand": rng.choice(BRANDS),
                "product_name": rng.choice(NAMES),
                "price": rng.choice(PRICES),
                "ingredients": random_ingredient_text(rng),
            }
        )
    return rows + rows[:20] + rows[:1] * 30


def silver_rows(rng: random.Random, n_products: int = 150) -> list[dict]:
    """Generate silver rows where a third of products share a formula and the rest range from similar to disjoint."""
    rows = []
    for i in range(n_products):
        source = rng.choice(["premium", "budget", "budget"])
        formula_draw = rng.random()
        if formula_draw < 0.33:
            positions = {"AQUA": 1, "GLYCERIN": 2, "UREA": 3, "MICA": 4}
        elif formula_draw < 0.45:
            positions = {"AMBER": 1, "MUSK": 2, f"TRACE {i}": None}
        elif formula_draw < 0.52:
            positions = {
                f"SECRET {i}": 1,
                **rng.choice([{}, {"AQUA": 2}, {"AQUA": None}]),
            }
        else:
            names = [
                "AQUA",
                *rng.sample(INGREDIENTS, rng.randint(1, 6)),
                *rng.sample(TYPOS, rng.random() < 0.2),
            ]
            positions = {
                name: None if rng.random() < 0.1 else pos
                for pos, name in enumerate(names, 1)
            }
        product_fields = {
            "product_id": f"{source}_{i}",
            "source": source,
            "brand": rng.choice(BRANDS),
            "product_name": rng.choice(NAMES),
            "price_eur": rng.choice([None, 0.0, 0.5, 3.0, 4.45, 20.0, 20.0, 95.5]),
            "url": rng.choice([None, _url(rng, 200), _url(rng, 200)]),
        }
        for name, position in positions.items():
            null_fields = (
                dict.fromkeys(["brand", "price_eur", "url"])
                if rng.random() < 0.1
                else {}
            )
            rows.append(
                {
                    **product_fields,
                    **null_fields,
                    "ingredient": name,
                    "position": position,
                }
            )
    return rows + rng.sample(rows, len(rows) // 10)


def gold_rows(rng: random.Random, n_products: int = 90) -> list[dict]:
    """Generate skewed matches where one product name and one budget product each account for a third of rows."""
    prices = [
        None,
        float("nan"),
        0.0,
        0.00004,
        2.005,
        3.0,
        4.45,
        20.0,
        80.00005,
        1234.5,
        1e15,
    ]
    rows = []
    for i in range(n_products):
        left = {
            "left_id": f"premium_{i}",
            "left_product_name": rng.choice(
                ["Night Silk", rng.choice(NAMES), f"Serum {i}"]
            ),
            "left_brand": rng.choice(BRANDS),
            "left_price_eur": rng.choice(prices),
            "left_url": rng.choice([None, _url(rng, 99)]),
        }
        for rank in rng.choice([(1, 2, 3)] * 5 + [(1,), (2, 3)]):
            right = {
                "right_id": f"budget_{0 if rng.random() < 0.33 else rng.randrange(n_products)}",
                "right_product_name": rng.choice(NAMES),
                "right_brand": rng.choice(BRANDS),
                "right_price_eur": rng.choice(prices),
                "cosine_similarity": rng.choice(
                    [0.0, 0.15, 0.29, 0.35, 0.5, 0.5, 0.5999, 0.6, 0.9998, 1.0]
                ),
            }
            rows.append({**left, **right, "rank": rank})
    return rows


def _synonyms() -> dict[str, str]:
    chain = ["GLYCERINE", *(f"STEP {i * 7 % 40}" for i in range(40)), "GLYCERIN"]
    cycle = ["TALC", "MICA", "ZINC", "SILK", "WAX", "TALC"]
    return (
        dict(zip(chain, chain[1:]))
        | dict(zip(cycle, cycle[1:]))
        | {"CLAY": "AMBER", "AMBER": "WAX", "ÖL": "ÖL"}
    )


def _saved_searches() -> list[dict]:
    searches = [
        (None, None, None),
        ("", None, float("nan")),
        ("%", None, 0.0),
        ("_", None, -1.0),
    ]
    searches += [
        ("SERUM", "Lux", 0.1),
        ("ÉCL", None, 0.15),
        ("süße", None, 0.35),
        (" lux", None, 0.6),
    ]
    searches += [(None, "", 0.0), ("absent", None, 0.0)]
    return [
        {
            "search_id": search_id,
            "search_text": text,
            "brand": brand,
            "min_similarity": min_similarity,
        }
        for search_id, (text, brand, min_similarity) in enumerate(searches)
    ]

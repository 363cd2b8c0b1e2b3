"""Tests that category inference matches brute-force scoring of every category."""

import math
import random

from marketgraph.models import listings
from tests.support.marketplace import make_event, make_df
from tests.support.tables import rows_of

# Synthetic bands and listings. Narrow bands end inside log2 price buckets that wider bands cover.
PRICE_BANDS = [
    ("art", 5_000.0, 9_000.0),
    ("books", 2.0, 90.0),
    ("homes", 300.0, 2_000.0),
    ("pets", 10.0, 400.0),
    ("tools", 20.0, 1_500.0),
]


def predict_categories(spark, offers) -> dict[str, str]:
    """Return the predicted category per product for (product, seller, category, prices) offers."""
    events = [
        make_event(
            user_id=f"u{product}",
            product_id=product,
            seller_id=seller,
            product_cat=cat,
            price=price,
        )
        for product, seller, cat, prices in offers
        for price in prices
    ]
    predictions_df = listings.infer_categories(
        make_df(spark, events), make_df(spark, PRICE_BANDS, "price_bands")
    )
    return {row.product_id: row.predicted_cat for row in rows_of(predictions_df)}


def reference_best_category(prices: list[float], peer_categories: list[str]) -> str:
    n_peers, scores = len(peer_categories), {}
    for category, low, high in PRICE_BANDS:
        vote_score = (
            6 * peer_categories.count(category) / (n_peers + 2) / (1 + n_peers / 50)
        )
        in_band_fraction = sum(low <= price <= high for price in prices) / len(prices)
        scores[category] = (vote_score + 0.05) * (
            in_band_fraction / math.log(high / low) + 0.03
        )
    return max(sorted(scores), key=scores.get)


def test_prefers_band_containing_price_over_nearby_narrower_band(spark):
    expected = {
        9.0: "books",
        280.0: "pets",
        300.0: "homes",
        2_000.0: "homes",
        2_001.0: "art",
    }
    offers = [(f"p{price}", f"sel_{price}", "tools", [price]) for price in expected]
    assert predict_categories(spark, offers) == {
        f"p{price}": category for price, category in expected.items()
    }


def test_predictions_match_brute_force_reference(spark):
    rng, offers = random.Random(0), []
    for n in range(400):
        prices = [round(2 ** rng.uniform(0, 14), 2) for _ in range(rng.randint(1, 3))]
        offers.append(
            (f"p{n}", f"sel_{rng.randrange(400)}", rng.choice(PRICE_BANDS)[0], prices)
        )
    expected = {
        product: reference_best_category(
            prices, [cat for p, s, cat, _ in offers if s == seller and p != product]
        )
        for product, seller, _, prices in offers
    }
    assert predict_categories(spark, offers) == expected

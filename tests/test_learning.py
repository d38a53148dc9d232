"""Tests for the ML models, evaluated on held-out data."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from catalogwatch.learning import descriptions, markdowns, queries, selectors
from catalogwatch.learning.brand_habits import (
    DISCOUNT_FEATURES,
    cluster_brands,
    build_discount_features,
)
from catalogwatch.sources.tables import CrawlTables
from tests.models.crawl import CrawlModel
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    collect_dicts,
    snapshot,
    collect_tuples,
)


@pytest.fixture(scope="module")
def products(spark, sample_dir):
    tables = CrawlTables(spark, sample_dir)
    return descriptions.build_product_dataset(tables.snapshot_rows, tables.listings)


def test_product_dataset_uses_latest_row_per_product(spark, odd_dir):
    expected_sql = """
        SELECT site, product_id, name, brand, nullif(r.category, ''),
               CASE WHEN list_price > 0 THEN list_price WHEN sale_price > 0 THEN sale_price END,
               product_id LIKE '%0' OR product_id LIKE '%5'
        FROM snapshot_rows r JOIN listings USING (prefix)
        WHERE product_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY site, product_id ORDER BY stamp DESC, prefix, page_idx, pos) = 1"""
    tables = CrawlTables(spark, odd_dir)
    products_df = descriptions.build_product_dataset(
        tables.snapshot_rows, tables.listings
    )
    assert_same_rows(
        collect_tuples(products_df),
        connect_duckdb(odd_dir).sql(expected_sql).fetchall(),
    )


def test_category_model_is_accurate_without_label_leakage(products, tmp_path):
    result = descriptions.train_category_model(products, f"{tmp_path}/honest")
    scored_pdf = result.scored.toPandas()
    holdout_pdf = scored_pdf[scored_pdf.held_out & scored_pdf.category.notna()]
    assert len(holdout_pdf) >= 200 and scored_pdf.confidence.between(0, 1).all()
    assert result.quality["accuracy"] == pytest.approx(
        (holdout_pdf.predicted == holdout_pdf.category).mean()
    )
    assert result.quality["accuracy"] >= 0.85
    assert json.loads((tmp_path / "honest/quality.json").read_text()) == result.quality

    mislabeled_df = products.withColumn(
        "category", F.expr("if(held_out, 'wrong', category)")
    ).repartition(3)
    prediction_columns = ("site", "product_id", "predicted", "confidence")
    mislabeled_result = descriptions.train_category_model(
        mislabeled_df, f"{tmp_path}/misled"
    )
    assert collect_tuples(
        mislabeled_result.scored, *prediction_columns
    ) == collect_tuples(result.scored, *prediction_columns)


def make_synthetic_products(spark, num_rows: int, *column_exprs: str):
    return spark.range(num_rows).selectExpr(
        "'s' AS site",
        "string(id) AS product_id",
        "id % 5 = 0 AS held_out",
        *column_exprs,
    )


def test_category_model_scales_to_thousands_of_classes(spark, tmp_path):
    column_exprs = (
        "concat('nuevo tipo', id DIV 5) AS name",
        "'Polo' AS brand",
        "string(id DIV 5) AS category",
    )
    result = descriptions.train_category_model(
        make_synthetic_products(spark, 15_000, *column_exprs), f"{tmp_path}/model"
    )
    assert result.quality == {"n_held_out": 3000, "accuracy": 1.0}


def test_top_weight_pruning_does_not_change_predictions(
    products, tmp_path, monkeypatch
):
    monkeypatch.setattr(descriptions, "FIRST_DEPTH", 1000)
    expected = collect_tuples(
        descriptions.train_category_model(products, f"{tmp_path}/m").scored.drop(
            "confidence"
        )
    )
    monkeypatch.setattr(descriptions, "FIRST_DEPTH", 1)
    assert (
        collect_tuples(
            descriptions.predict_categories(products, f"{tmp_path}/m").drop(
                "confidence"
            )
        )
        == expected
    )


def test_rare_term_in_large_vocabulary_affects_predicted_price(spark, tmp_path):
    common_words_expr = "array_join(transform(sequence(1, 20), n -> concat('w', id DIV 10, 'x', n)), ' ')"
    rare_brand_expr = "if(id IN (1, 11, 21, 30), 'Lujo', 'Polo') AS brand"
    price_expr = "if(brand = 'Lujo', 1e4, 1e2) AS regular_price"
    column_exprs = (
        f"if(id < 40, NULL, {common_words_expr}) AS name",
        rare_brand_expr,
        "'Moda' AS category",
        price_expr,
    )
    scored_df = descriptions.train_price_model(
        make_synthetic_products(spark, 20_000, *column_exprs), f"{tmp_path}/model"
    ).scored
    [(luxury_price,), (standard_price,)] = (
        scored_df.where("product_id IN (30, 35)")
        .orderBy("brand")
        .select("predicted_price")
        .collect()
    )
    assert luxury_price > 5 * standard_price


def test_price_model_beats_baseline_without_label_leakage(products, tmp_path):
    products_pdf = products.toPandas().set_index(["site", "product_id"])
    masked_df = products.withColumn(
        "regular_price", F.expr("if(held_out, 1e9, regular_price)")
    )
    scored_pdf = (
        descriptions.train_price_model(masked_df, f"{tmp_path}/model")
        .scored.toPandas()
        .set_index(["site", "product_id"])
    )
    actual_prices = products_pdf.regular_price[products_pdf.held_out].dropna()
    model_error = (
        np.log(scored_pdf.predicted_price[actual_prices.index] / actual_prices)
        .abs()
        .mean()
    )
    baseline_error = (
        np.log(
            products_pdf.regular_price[~products_pdf.held_out].median() / actual_prices
        )
        .abs()
        .mean()
    )
    assert len(actual_prices) >= 200 and (scored_pdf.predicted_price > 0).all()
    assert model_error <= 0.6 * baseline_error


def test_edge_case_products_get_known_category_and_positive_price(spark, odd_dir):
    categories_pdf = queries.learn_missing_category(spark, odd_dir).toPandas()
    prices_pdf = queries.learn_list_price(spark, odd_dir).toPandas()
    assert (
        len(categories_pdf)
        == len(prices_pdf)
        == len(prices_pdf.groupby(["site", "product_id"]))
        > 0
    )
    assert set(categories_pdf.predicted) <= set(
        categories_pdf.category[~categories_pdf.held_out].dropna()
    )
    assert (prices_pdf.predicted_price > 0).all()


def test_models_train_on_single_row_and_predict_null_without_training_data(
    spark, tmp_path
):
    rows = snapshot(
        0,
        {"product_id": "1", "category": "Moda", "list_price": 9.0},
        {"product_id": "10", "name": "x"},
    )
    listings_df = create_df(spark, "listings", [{"prefix": "shop"}])
    products_df = descriptions.build_product_dataset(
        create_df(spark, "snapshot_rows", rows), listings_df
    )
    assert (
        collect_tuples(
            descriptions.train_category_model(products_df, f"{tmp_path}/a").scored,
            "predicted",
        )
        == [("Moda",)] * 2
    )
    prices_df = descriptions.train_price_model(products_df, f"{tmp_path}/b").scored
    assert collect_tuples(prices_df, "predicted_price") == [(pytest.approx(9.0),)] * 2

    holdout_df = products_df.where("held_out")
    categories_df = descriptions.train_category_model(
        holdout_df, f"{tmp_path}/c"
    ).scored
    assert collect_tuples(categories_df, "predicted", "confidence") == [(None, None)]
    assert collect_tuples(
        descriptions.train_price_model(holdout_df, f"{tmp_path}/d").scored,
        "predicted_price",
    ) == [(None,)]


def test_latest_snapshot_does_not_leak_into_earlier_risk_scores(spark, tmp_path):
    def compute_risk_scores(last_price: float) -> list[tuple]:
        rows = [
            row
            for day_offset in range(6)
            for row in snapshot(
                day_offset,
                *(
                    {
                        "product_id": str(n),
                        "brand": "ab"[n % 2],
                        "sale_price": (
                            last_price if day_offset == 5 else 90.0 - n % 2 * day_offset
                        ),
                    }
                    for n in range(20)
                ),
            )
        ]
        observations_df = markdowns.build_price_observations(
            create_df(spark, "snapshot_rows", rows)
        )
        scored_df = markdowns.train_markdown_model(
            observations_df, f"{tmp_path}/{last_price}"
        ).scored
        return collect_tuples(
            scored_df.where("was_cut IS NOT NULL"), "product_id", "risk"
        )

    assert_same_rows(compute_risk_scores(1.0), compute_risk_scores(500.0))


def test_brand_clusters_explain_most_variance(spark, sample_dir):
    brands_pdf = queries.cluster_brand_discounting(spark, sample_dir).toPandas()
    features_pdf = brands_pdf[list(DISCOUNT_FEATURES)]
    within_cluster_sse = (
        (
            (
                features_pdf
                - features_pdf.groupby(brands_pdf.cluster_id).transform("mean")
            )
            ** 2
        )
        .to_numpy()
        .sum()
    )
    assert set(brands_pdf.cluster_id) == {0, 1, 2, 3}
    assert (
        within_cluster_sse
        <= 0.25 * ((features_pdf - features_pdf.mean()) ** 2).to_numpy().sum()
    )


def test_discounts_are_clamped_and_brands_with_equal_features_share_cluster(spark):
    brands = ["Polo", " POLO", "Ñu", "ñu", "rare", None]
    rows = snapshot(
        0,
        *(
            {"brand": brand, "discount_pct": pct}
            for brand in brands
            for pct in (None, -5.0, 50.0, 51.0, 140.0) * 2
        ),
    )
    clustered_rows = collect_tuples(
        cluster_brands(
            build_discount_features(create_df(spark, "snapshot_rows", rows * 2))
        )
    )
    assert_same_rows(
        clustered_rows, [(brand, 0.6, 0.4, 0.402, 0) for brand in ("POLO", "ÑU")]
    )


def test_learned_selectors_generalize_to_held_out_pages(spark, sample_dir):
    contents_df = selectors.page_contents(CrawlTables(spark, sample_dir).page_fetches)
    selectors_df = selectors.learn_selectors(contents_df.where("fetch_id % 3 != 0"))
    cards = collect_dicts(
        selectors.extract_with_selectors(
            contents_df.where("fetch_id % 3 = 0"), selectors_df
        )
    )
    cards_by_key = {
        (card["fetch_id"], card["name"]): card for card in cards if card["name"]
    }

    reference_model = CrawlModel(sample_dir)
    tiles = [
        tile
        for tile in reference_model.extract_offset_tiles()
        + reference_model.extract_raw_tiles()
        if tile["fetch_id"] % 3 == 0
    ]
    tile_card_pairs = [
        (tile, cards_by_key.get((tile["fetch_id"], " ".join(tile["title"].split()))))
        for tile in tiles
        if tile["title"]
    ]
    assert np.mean([card is not None for _, card in tile_card_pairs]) >= 0.9
    priced_pairs = [
        (tile, card)
        for tile, card in tile_card_pairs
        if card and tile.get("sale_price")
    ]
    assert (
        np.mean(
            [card["min_price"] == tile["sale_price"] for tile, card in priced_pairs]
        )
        >= 0.9
    )


def test_malformed_html_yields_no_duplicate_cards(spark, odd_dir):
    cards = collect_tuples(
        queries.extract_learned_tiles(spark, odd_dir), "fetch_id", "card"
    )
    assert len(set(cards)) == len(cards) > 0


def test_learns_selectors_for_unknown_layout(spark):
    cards_html = "".join(
        f'<li class="zz"><a class="go" href="/item{n}">Lámpara de mesa {n}</a><u>Acme</u><s>$2{n}0</s></li>'
        for n in range(4)
    )
    page = {
        "runner": "raw",
        "status": 200,
        "url": "https://new.example/",
        "html": f'<a href="/">Inicio</a><ol>{cards_html}',
    }
    invalid_pages = [
        page | {"fetch_id": 2, "html": None},
        page | {"fetch_id": 3, "url": "https://blocked.example/", "html": "<p>No"},
    ]
    contents_df = selectors.page_contents(
        create_df(spark, "page_fetches", [page | {"fetch_id": 1}] * 2 + invalid_pages)
    )
    assert collect_tuples(selectors.learn_selectors(contents_df)) == [
        ("new.example", "raw", "li.zz", "a.go", "li.zz s", 4)
    ]


def test_learns_and_extracts_cards_with_deeply_nested_prices(spark):
    prices = {
        "329,00 $": (329.0, 329.0),
        "10.890,00 $ 9.999,50 $": (9999.5, 10_890.0),
        "$1,299": (1299.0, 1299.0),
    }
    cards_html = "".join(
        f'<li class="zz"><a class="go" href="/{n}">Lámpara {n}</a>{"<div>" * 11}<s>{text}</s>{"</div>" * 11}</li>'
        for n, text in enumerate(prices)
    )
    page = {
        "fetch_id": 1,
        "runner": "raw",
        "status": 200,
        "url": "https://new.example/",
        "html": f"<ol>{cards_html}</ol>",
    }
    contents_df = selectors.page_contents(create_df(spark, "page_fetches", [page]))
    cards_df = selectors.extract_with_selectors(
        contents_df, selectors.learn_selectors(contents_df)
    )
    assert collect_tuples(cards_df, "name", "min_price", "max_price") == [
        (f"Lámpara {n}", *amounts) for n, amounts in enumerate(prices.values())
    ]

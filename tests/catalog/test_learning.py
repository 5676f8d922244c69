from collections import Counter, defaultdict
from math import inf, log
from statistics import mean
from zlib import crc32

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tallyloom.catalog import queries
from tallyloom.catalog.alignment import align_attributes, apply_attribute_alignment
from tallyloom.catalog.models import (
    learn_categories,
    learn_prices,
    predict_categories,
    predict_prices,
)
from tallyloom.catalog.records import LISTING_KEYS, get_latest_listings
from tallyloom.catalog.sql import MONTHLY_PRICES
from tallyloom.sources.tables import read_table
from tests.crawl.odd_pages import (
    make_capture,
    with_ids_and_timestamps,
    product_a,
    product_b,
)
from tests.support import (
    assert_quantiles,
    assert_same_rows,
    utc_datetime,
    make_df,
    collect_sorted,
    fetch_sql_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def records(spark, data_dir):
    return read_table(spark, data_dir, "product_records")


def split_train_test(predictions_df, label_col):
    subsets = defaultdict(list)
    for row in predictions_df.collect():
        assert row.subset == (
            "open"
            if row[label_col] is None
            else "train" if crc32(row.url.encode()) % 5 else "test"
        )
        subsets[row.subset].append(row)
    return subsets["train"], subsets["test"]


def test_category_model_beats_majority_class_baseline(spark, records, tmp_path):
    predictions_df = learn_categories(records, f"{tmp_path}/first")
    train, test = split_train_test(predictions_df, "list_title")
    [(majority_class, _)] = Counter(row.list_title for row in train).most_common(1)
    accuracy = mean(row.predicted_title == row.list_title for row in test)
    baseline = mean(majority_class == row.list_title for row in test)
    assert len(test) >= 50 and 1 - accuracy <= (1 - baseline) / 4
    metrics = spark.read.parquet(f"{tmp_path}/first/accuracy").first()
    assert tuple(metrics) == pytest.approx((len(test), accuracy, baseline))
    assert all(0 < row.confidence <= 1 for row in predictions_df.collect())
    assert_same_rows(
        learn_categories(records.repartition(5), f"{tmp_path}/second"),
        predictions_df.collect(),
    )
    featureless_df = make_df(spark, "product_records", [{"record_id": 1}])
    model_df = spark.read.parquet(f"{tmp_path}/first/model")
    assert (
        predict_categories(featureless_df, model_df).first().predicted_title
        == majority_class
    )


def test_price_model_beats_category_mean_baseline(spark, records, tmp_path):
    predictions_df = learn_prices(records, str(tmp_path)).join(
        get_latest_listings(records, "list_title"), LISTING_KEYS
    )
    train, test = split_train_test(predictions_df, "price_value")

    def mean_log_price(title):
        return mean(
            log(row.price_value)
            for row in [
                sample for sample in train if title and sample.list_title == title
            ]
            or train
        )

    error = mean(abs(log(row.predicted_price / row.price_value)) for row in test)
    baseline = mean(
        abs(mean_log_price(row.list_title) - log(row.price_value)) for row in test
    )
    assert len(test) >= 50 and error <= 0.6 * baseline
    assert tuple(spark.read.parquet(f"{tmp_path}/error").first()) == pytest.approx(
        (len(test), error, baseline)
    )
    featureless_df = make_df(spark, "product_records", [{"record_id": 1}])
    assert (
        0
        < predict_prices(featureless_df, PipelineModel.load(f"{tmp_path}/model"))
        .first()
        .predicted_price
        < inf
    )


def test_both_models_learn_known_rule_from_edge_case_rows(spark, tmp_path):
    product_types = [
        ("Лак", "Краски", 100),
        ("Пила", "Инструмент", 900),
        ("Шланг", "Сад", 30),
    ]

    def make_record(i):
        (noun, title, price), (product_line, factor) = (
            product_types[i % 3],
            [("мини", 1), ("ЛЮКС", 4)][i // 3 % 2],
        )
        features = {
            "product_name": f"{noun}, {product_line} N{i}",
            "attrs": [None, (None, None), ("", "")] if i % 2 else None,
        }
        if i % 7 == 0:
            features = {
                "attrs": [("Вид", noun), ("Линейка", product_line)] * 2,
                "breadcrumbs": [None],
            }
        labels = (
            {"list_title": title, "price": f" {price * factor},0"}
            if i % 11
            else {"price": "NaN"}
        )
        return {
            "record_id": i,
            "shop": "s",
            "url": f"/я/{i}",
            "run_at": utc_datetime("2023-01-01"),
            **features,
            **labels,
        }

    folder = write_tables(tmp_path, product_records=map(make_record, range(400)))
    _, test = split_train_test(
        queries.catalog_category_model(spark, folder), "list_title"
    )
    assert len(test) >= 50 and all(
        row.predicted_title == row.list_title for row in test
    )
    _, test = split_train_test(
        queries.catalog_price_model(spark, folder), "price_value"
    )
    assert mean(abs(log(row.predicted_price / row.price_value)) for row in test) < 0.1


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    unlabelled_df = make_df(
        spark,
        "product_records",
        [
            {
                "record_id": 1,
                "shop": "s",
                "url": "/a",
                "run_at": utc_datetime("2023-01-01"),
            }
        ],
    )
    assert collect_sorted(learn_categories(unlabelled_df, f"{tmp_path}/a")) == [
        ("s", "/a", "open", None, None, None)
    ]
    assert collect_sorted(learn_prices(unlabelled_df, f"{tmp_path}/b")) == [
        ("s", "/a", "open", None, None)
    ]
    single_price_df = learn_prices(
        unlabelled_df.withColumn("price", F.lit("5")), f"{tmp_path}/c"
    )
    assert collect_sorted(single_price_df) == [("s", "/a", "train", 5.0, 5.0)]


def test_aligns_attribute_names_and_units_by_value(spark):
    def make_attrs(shop, i):
        country = f"Land {i % 7}"
        weight = 1.25 + i
        flag_values = ["yes", "no"]
        attrs_by_shop = {
            "kilos": [
                ("Weight, kg", f"{weight}".replace(".", ",")),
                ("Country", country),
                ("Gift", flag_values[i % 2]),
            ],
            "grams": [
                ("Mass", f"{weight * 1000:.0f} g"),
                ("Made in", country.upper()),
                ("New", flag_values[i // 2 % 2]),
            ],
        }
        return [("Штрихкод", f"46{i:011d}"), *attrs_by_shop[shop.rstrip("2")], None]

    listings = [(shop, i) for shop in ("kilos", "kilos2", "grams") for i in range(20)]
    rows = [
        {
            "record_id": n,
            "shop": shop,
            "url": f"/{i}",
            "run_at": utc_datetime("2023-01-01"),
            "attrs": make_attrs(shop, i),
        }
        for n, (shop, i) in enumerate(listings)
    ]
    records_df = make_df(spark, "product_records", rows)
    alignment_df = align_attributes(records_df)
    assert collect_sorted(
        alignment_df.where("shop = 'grams'"),
        "attr_key",
        "unit",
        "common_key",
        "common_unit",
        "factor",
    ) == [
        ("Made in", "", "Country", "", 1.0),
        ("Mass", "g", "Weight, kg", "kg", 0.001),
        ("New", "", "New", "", 1.0),
        ("Штрихкод", "", "Штрихкод", "", 1.0),
    ]
    weights_df = apply_attribute_alignment(records_df, alignment_df).where(
        "url = '/1' AND common_key = 'Weight, kg'"
    )
    assert collect_sorted(weights_df, "number", "common_unit") == [(2.25, "kg")] * 3


def test_alignment_resolves_transitive_matches_and_uses_all_evidence_types(
    spark, tmp_path
):
    def make_attrs(shop, i):
        level = f"{(1 - i) * (i % 2) / 10}"
        return {
            "metres": [
                ("Length, m", f"{1 + i}.011"),
                ("Code", f"{77_000_000 + i}"),
                ("Level, m", level),
            ],
            "centimetres": [
                ("Extent", f"{101 + 100 * i},1 сантиметров"),
                ("Depth", f"{float(level) * 100:.0f}cm"),
            ],
            "millimetres": [("Size (миллиметры)", f"{1011 + 1000 * i}")],
            "codes": [
                ("Штрихкод", f"10{i:011d}"),
                ("Ref", f"{77_000_010 + i}"),
                ("Same", f"{77_000_000 + i}"),
            ],
        }[shop] + [("Штрихкод", f"46{i:011d}")]

    products_by_shop = {
        "metres": range(30),
        "centimetres": range(20, 40),
        "millimetres": range(30, 40),
        "codes": range(10),
    }
    listings = enumerate(
        (shop, i) for shop in products_by_shop for i in products_by_shop[shop]
    )
    rows = [
        {
            "record_id": n,
            "shop": shop,
            "url": f"/{i}",
            "run_at": utc_datetime("2023-01-01"),
            "attrs": make_attrs(shop, i),
        }
        for n, (shop, i) in listings
    ]
    folder = write_tables(tmp_path, product_records=rows, measured_records=rows)
    for query in (
        queries.catalog_attribute_alignment,
        queries.catalog_measure_alignment,
    ):
        assert collect_sorted(
            query(spark, folder).where("attr_key <> common_key"),
            "attr_key",
            "common_key",
            "factor",
        ) == [
            ("Depth", "Level, m", 0.01),
            ("Extent", "Length, m", 0.01),
            ("Same", "Code", 1.0),
            ("Size (миллиметры)", "Length, m", 0.001),
        ]
    aligned_df = queries.catalog_aligned_attributes(spark, folder).where(
        "url IN ('/30', '/31') AND common_unit = 'm'"
    )
    assert collect_sorted(aligned_df, "number") == [
        (-3.0,),
        (0.0,),
        (31.011,),
        (31.011,),
        (32.011,),
        (32.011,),
    ]


def test_does_not_merge_flags_that_mostly_agree_by_chance(spark):
    flag_periods = {
        "first": {"Fragile": 11, "Outdoor": 13},
        "second": {"Breaks": 11, "Garden": 13},
    }
    listings = enumerate(
        [("first", i) for i in range(300)] + [("second", i) for i in range(200)]
    )

    def make_attrs(shop, i):
        return [
            ("Штрихкод", f"46{i:011d}"),
            *(
                (name, str(i % period == 0))
                for name, period in flag_periods[shop].items()
            ),
        ]

    rows = [
        {
            "record_id": n,
            "shop": shop,
            "url": f"/{i}",
            "run_at": utc_datetime("2023-01-01"),
            "attrs": make_attrs(shop, i),
        }
        for n, (shop, i) in listings
    ]
    merged_df = align_attributes(make_df(spark, "product_records", rows)).where(
        "attr_key <> common_key"
    )
    assert collect_sorted(merged_df, "attr_key", "common_key") == [
        ("Breaks", "Fragile"),
        ("Garden", "Outdoor"),
    ]


def test_finds_synonym_when_chance_matches_have_more_votes(spark):
    flag_bits = {
        "first": {"Gift": 0, "New": 1, "Sale": 2, "Washable": 3},
        "second": {"Can be washed": 3},
    }
    listings = enumerate(
        [("first", i) for i in range(80)] + [("second", i) for i in range(64)]
    )

    def make_attrs(shop, i):
        return [
            ("Штрихкод", f"46{i:011d}"),
            *(
                (name, ["no", "yes"][i >> bit & 1])
                for name, bit in flag_bits[shop].items()
            ),
        ]

    rows = [
        {
            "record_id": n,
            "shop": shop,
            "url": f"/{i}",
            "run_at": utc_datetime("2023-01-01"),
            "attrs": make_attrs(shop, i),
        }
        for n, (shop, i) in listings
    ]
    merged_df = align_attributes(make_df(spark, "product_records", rows)).where(
        "attr_key <> common_key"
    )
    assert collect_sorted(merged_df, "attr_key", "common_key") == [
        ("Can be washed", "Washable")
    ]


def test_finds_sample_data_synonyms_without_false_positives(spark, data_dir):
    merged_df = queries.catalog_attribute_alignment(spark, data_dir).where(
        "lower(attr_key) <> lower(common_key)"
    )
    pairs = {
        frozenset(pair) for pair in collect_sorted(merged_df, "attr_key", "common_key")
    }
    # Some sample shops store the article number in an attribute called "name".
    synonyms = [
        ("Масса", "Вес, кг"),
        ("Страна", "Страна производства"),
        ("Артикул", "name"),
    ]
    assert pairs == set(map(frozenset, synonyms))


@pytest.mark.parametrize(
    "query", [queries.layout_selector_repair, queries.layout_redesign_repair]
)
def test_repairs_selectors_for_renamed_element_and_moved_attribute(
    spark, tmp_path, query
):
    def make_run(run_id, make_page_a, make_page_b):
        pages = [("product_a", make_page_a(str(i))) for i in range(4)] + [
            ("product_b", make_page_b(f"{i}.5")) for i in range(4)
        ]
        return [
            make_capture(kind, f"/p/{i}", html, run_id=run_id)
            for i, (kind, html) in enumerate(pages)
        ]

    def make_moved_price_page(price):
        return product_b(price).replace(
            'id="mnogo_prd_price" data-repid_price', 'class="cost" data-amount'
        )

    before = make_run("before", lambda sku: product_a(sku=sku), product_b)
    after = make_run(
        "after", lambda sku: product_a(sku=sku, stock="stock"), make_moved_price_page
    )
    captures = with_ids_and_timestamps(
        before + [page | {"captured_at": utc_datetime("2023-04-01")} for page in after]
    )
    top_proposals_df = query(
        spark, write_tables(tmp_path, captures=captures, redesign_captures=captures)
    ).where("proposal_no = 1")
    assert collect_sorted(
        top_proposals_df, "run_id", "field_name", "selector", "score"
    ) == [
        ("after", "availability", "//div[@data-testid='stock_mf-pdp']", 1.0),
        ("after", "price", "//div[@class='cost']/@data-amount", 1.0),
    ]


@pytest.mark.parametrize("folder", ["data_dir", "odd_records"])
def test_price_quantiles(spark, request, folder):
    folder = request.getfixturevalue(folder)
    prices_by_group = {
        row[:2]: row[2] for row in fetch_sql_rows(MONTHLY_PRICES, folder)
    }
    quantiles_df = queries.catalog_price_quantiles(spark, folder)
    assert_quantiles(quantiles_df, prices_by_group)
    assert {row[:2]: row.offer_count for row in quantiles_df.collect()} == {
        key: len(values) for key, values in prices_by_group.items()
    }

import random
from datetime import timedelta

import pytest

from tests.support import utc_datetime, write_tables


@pytest.fixture(scope="session")
def odd_records(tmp_path_factory) -> str:
    """Write edge-case records: duplicates, gaps between runs, unparsable prices, and colliding, empty or null names."""
    rng = random.Random(11)
    run_times = [
        utc_datetime("2022-10-31 23:30") + timedelta(hours=hours)
        for hours in (0, 1, 720, 721, 1500)
    ]
    prices = [
        None,
        "",
        "12,5",
        "12.50",
        "\xa012.5",
        "10",
        "20",
        "1 000",
        "NaN",
        "0",
        "-inf",
    ]
    attr_values = [
        None,
        "",
        "4600000000001",
        " 4600000000002 ",
        "0000000000000",
        "46000000000011",
        "9",
        "10",
    ]
    attr_keys = [None, "", "a", "a", "a_1", "A", "name", "run_at", 'q"`.,\n']
    attr_keys += ["Артикул", "Код товара", "Штрихкод", "Штрихкод"]
    words = "Лак люкс белый 2л XD1 новинка".split()

    def make_attributes():
        return [
            rng.choice([None, *[(rng.choice(attr_keys), rng.choice(attr_values))] * 9])
            for _ in range(rng.randrange(6))
        ]

    records = [
        {
            "record_id": record_id,
            "shop": rng.choice(["hot", "hot", "b/c", "007", f"shop{record_id}"]),
            "run_at": rng.choice(run_times),
            "layout": rng.choice("ABB?"),
            "url": f"/p/{rng.randrange(12)}",
            "list_title": rng.choice([None, "", "Краски", "Краски"]),
            "sku": rng.choice([None, "", str(rng.randrange(300))]),
            "product_name": rng.choice(
                [None, "🛠", ", ".join(rng.sample(words, rng.randint(4, 6))).upper()]
            ),
            **{
                column: rng.choice(prices)
                for column in ("list_price", "price", "price_old")
            },
            "breadcrumbs": rng.choice(
                [None, [], [None], ["a"], ["a > b"], ["a", None, "b"], ["a", "b", ""]]
            ),
            "attrs": rng.choice([None, make_attributes(), make_attributes()]),
        }
        for record_id in rng.sample(range(1_000), 300)
    ]
    return write_tables(tmp_path_factory.mktemp("records"), product_records=records)

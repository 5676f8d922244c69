import random

from tallyloom.functions.prices import (
    parse_number_or_default,
    parse_number,
    parse_valid_price,
)
from tests.support import assert_same_rows, make_df


def test_parses_documented_cases(spark):
    valid_cases = {
        " 12,5 ": 12.5,
        "\xa012.50\n": 12.5,
        "1,234": 1.234,
        "1e3": 1000.0,
        "1_000": 1000.0,
        ",5": 0.5,
        "5,": 5.0,
    }
    invalid_texts = [
        None,
        "",
        "abc",
        "1 234",
        "1,234.5",
        "1d",
        "1f",
        "0x1p3",
        "1__0",
        "_1",
        ".",
        "1e",
        "١٢",
        "+-nan",
    ]
    df = make_df(spark, "t string", zip([*valid_cases, *invalid_texts]))
    assert_same_rows(
        df.select("t", parse_number_or_default("t", -1.0)),
        [*valid_cases.items(), *((text, -1.0) for text in invalid_texts)],
    )


def test_parse_number_matches_python_on_random_text(spark):
    rng = random.Random(2)
    fragments = [*"0117,._eE+- ", "inf", "INFINITY", "NaN", "\u2009", "999"]
    texts = {
        "".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(20_000)
    }

    def parse_or_none(text):
        try:
            return float(text.replace(",", "."))
        except ValueError:
            return None

    result = make_df(spark, "t string", zip(texts)).select("t", parse_number("t"))
    assert_same_rows(result, [(text, parse_or_none(text)) for text in texts])


def test_only_finite_positive_prices_are_valid(spark):
    invalid_texts = ["0", "-1", "nan", "inf", "1e999", "x", None]
    result = make_df(spark, "t string", zip([*invalid_texts, "0,01"])).select(
        "t", parse_valid_price("t")
    )
    assert_same_rows(
        result, [*((text, None) for text in invalid_texts), ("0,01", 0.01)]
    )

import random
from fractions import Fraction
from itertools import combinations
from math import ceil

import pytest

from tallyloom.operators.similarity import find_similar_sets
from tests.support import assert_same_rows, make_df


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(7, 10), Fraction(4, 5)], ids=str
)
def test_matches_brute_force_jaccard_for_small_and_large_sets(
    spark, threshold, any_size
):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(90)]
    base_sets = [
        set(rng.sample(vocabulary, size)) for size in [*range(1, 16), 20, 35, 50, 70]
    ]
    variants = {
        tuple(
            sorted(
                set(rng.sample(sorted(base), max(1, len(base) - rng.randrange(4))))
                | set(extra_tokens)
            )
        )
        for base in base_sets
        for extra_tokens in (
            rng.sample(vocabulary[:6], rng.randrange(3)) for _ in range(25)
        )
    }
    # Add subsets that just meet the threshold, and sets large enough to produce millions of token pairs.
    variants |= {
        tuple(sorted(rng.sample(sorted(base), ceil(threshold * len(base)))))
        for base in base_sets
    }
    variants |= {
        tuple(sorted(f"x{i}" for i in range(start, 10_000))) for start in (0, 1_500)
    }
    token_sets = list(
        enumerate(sorted(variants, key=lambda tokens: (len(tokens), tokens)))
    )
    scored_pairs = [
        (j, i, Fraction(len({*a} & {*b}), len({*a, *b})))
        for (i, a), (j, b) in combinations(token_sets, 2)
    ]
    expected = [
        (larger_id, smaller_id, float(similarity))
        for larger_id, smaller_id, similarity in scored_pairs
        if similarity >= threshold
    ]
    assert len(expected) > 300
    assert_same_rows(
        find_similar_sets(
            make_df(spark, "set_id bigint, tokens array<string>", token_sets), threshold
        ),
        expected,
    )

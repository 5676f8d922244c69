import random
from itertools import combinations

import pytest

from tallyloom.llm.prefix_families import assign_prefix_families
from tests.support import make_df


def collect_families(spark, shingle_sets, threshold):
    df = make_df(
        spark,
        "node bigint, shingles array<bigint>",
        [(node, sorted(shingles)) for node, shingles in enumerate(shingle_sets)],
    )
    return dict(assign_prefix_families(df, threshold).collect())


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_sets_at_or_above_threshold_share_a_family(spark, threshold):
    rng = random.Random(1)
    shingle_sets = [
        {
            *range(rng.randint(0, 8)),
            *rng.sample(range(100 * topic, 100 * topic + 12), rng.randint(6, 12)),
        }
        for topic in range(1, 200)
        for _ in range(3)
    ]
    similarities = {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
    }
    families = collect_families(spark, shingle_sets, threshold)
    assert threshold in similarities.values() and len(set(families.values())) > 50
    assert all(
        families[a] == families[b]
        for (a, b), similarity in similarities.items()
        if similarity >= threshold
    )


def test_sets_sharing_only_a_template_have_no_family(spark):
    assert (
        collect_families(
            spark,
            [{*range(85), *range(100 * i, 100 * i + 15)} for i in range(1, 50)],
            0.8,
        )
        == {}
    )

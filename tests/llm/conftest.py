import pytest
from pyspark.sql import functions as F

from tallyloom.llm import pairing


@pytest.fixture
def pairs_in_cells(monkeypatch: pytest.MonkeyPatch) -> list[float]:
    """Record the candidate pair count of each subsequent similarity join, summed over the cells of all its tables."""
    pair_counts, original_tiles = [], pairing._tiles

    def tiles_spy(nodes, entries, cells):
        pair_counts.append(
            cells.agg(F.sum(F.col("nodes") * (F.col("nodes") - 1) / 2)).first()[0]
        )
        return original_tiles(nodes, entries, cells)

    monkeypatch.setattr(pairing, "_tiles", tiles_spy)
    return pair_counts

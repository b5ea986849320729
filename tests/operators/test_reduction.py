import numpy as np
import pyarrow as pa
import pytest

from tabulyst.operators import manifold
from tabulyst.support.batches import load
from tests.comparison import to_sorted_pandas, rows


def positions(embedding_df):
    return to_sorted_pandas(embedding_df, "id")[["x", "y"]].values


@pytest.mark.parametrize("name", manifold.__all__)
def test_single_row_is_embedded_at_origin(vectors, name):
    embed = getattr(manifold, name)
    df = vectors([[4.0, 2.0]])
    assert rows(embed(df, "id", "features")) == [(0, 0, 0)]
    assert rows(embed(df.limit(0), "id", "features")) == []

import math

import pytest

from tabulyst.operators import features
from tabulyst.support.small import TooLargeError
from tests.comparison import rows


@pytest.fixture
def train(frame):
    data = [(1, "b", 10, 2.0, 5), (2, "B", 9, 4.0, 5), (3, None, 10, math.nan, 5)]
    return frame(data, "id int, kind string, code int, size double, flat int")


def test_category_levels_sort_by_code_point_or_numerically(train):
    levels = features.category_levels(train, ["kind", "code"])
    assert levels == {"kind": ["B", "b"], "code": [9, 10]}
    with pytest.raises(TooLargeError):
        features.category_levels(train, ["id"], limit=2)


def test_dummies_replace_source_columns(train):
    codes_df = train.select("id", "code")
    assert features.dummies(codes_df, ["code"]).columns == ["id", "code_9", "code_10"]
    assert rows(features.dummies(codes_df, ["code"], drop_first=True)) == [
        (1, 1),
        (2, 0),
        (3, 1),
    ]
    with pytest.raises(ValueError, match="same column name"):
        features.dummies(
            codes_df.withColumn("twin", codes_df.code), ["code", "twin"], prefix=False
        )


@pytest.mark.parametrize("limit", [256, 1])
def test_label_encoding_matches_for_expression_and_join_paths(
    train, monkeypatch, limit
):
    monkeypatch.setattr(features, "MAX_LEVELS_IN_EXPRESSION", limit)
    encoded = features.label_encode(train, {"kind": "k", "code": "c"})
    assert rows(encoded.select("id", "k", "c")) == [(1, 1, 1), (2, 0, 0), (3, None, 1)]


def test_min_max_scale_returns_zero_for_constant_and_null_for_nan(train):
    scaled = features.min_max_scale(train, {"size": "s", "flat": "f"})
    assert rows(scaled.select("id", "s", "f")) == [(1, 0, 0), (2, 1, 0), (3, None, 0)]


def test_restored_preprocessor_encodes_unseen_rows(spark, frame, train):
    fitted = features.Preprocessor.fit(train, ["kind", "code"], ["size", "flat"])
    restored = features.Preprocessor.from_frame(fitted.to_frame(spark))
    assert restored == fitted
    assert list(restored.features()) == [
        "kind=B",
        "kind=b",
        "code=9",
        "code=10",
        "size",
        "flat",
    ]
    unseen = frame([(9, "z", 9, 8.0, 6)], train.schema)
    assert restored.transform(unseen).first().features == [0, 0, 1, 0, 3, 0]

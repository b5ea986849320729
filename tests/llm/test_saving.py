import pytest
from pyspark.errors import AnalysisException

from tabulyst.llm.chat_model import TurnModel
from tabulyst.llm.neighbor_search import VectorIndex
from tabulyst.llm.quality import QualityModel, fit_quality_model
from tabulyst.llm.saving import load_model, save_model
from tests.comparison import rows


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "model")


def test_loaded_classifier_returns_same_scores(spark, frame, prose, path):
    # The low-quality text is synthetic test data.
    records = [(n, prose(50) if n % 2 else "$$$ " * n, n % 2) for n in range(40)]
    docs = frame(records, "doc_id bigint, text string, quality int")
    fitted = fit_quality_model(docs, docs)
    save_model(spark, fitted, path)
    loaded = load_model(spark, QualityModel, path)
    for label, fitted_score, loaded_score in rows(
        docs.select("quality", fitted.score("text"), loaded.score("text"))
    ):
        assert fitted_score == loaded_score and (loaded_score > 0.5) == label


def test_rejects_overwrite_and_model_type_mismatch(spark, path):
    save_model(spark, TurnModel.from_counts(), path)
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, TurnModel.from_counts(), path)
    with pytest.raises(ValueError, match="holds no QualityModel"):
        load_model(spark, QualityModel, path)
    assert (
        load_model(spark, TurnModel, path).emissions
        == TurnModel.from_counts().emissions
    ).all()


def test_loaded_index_returns_same_neighbors(spark, vectors, rng, path):
    points = vectors(rng.normal(size=(300, 8)))
    original = VectorIndex.build(points, "id", "features", branching=4, leaf_rows=16)
    original.save(path)
    loaded = VectorIndex.open(spark, path, "id", "features")
    query_df = points.filter("id < 20")
    actual = rows(loaded.search(query_df, k=3))
    assert len(actual) == 60 and actual == rows(original.search(query_df, k=3))

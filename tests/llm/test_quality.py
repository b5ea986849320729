import zlib

import numpy as np
import pyarrow.parquet as pq

from tabulyst.llm import queries
from tabulyst.llm.boosted_trees import fit_boosted_trees
from tabulyst.llm.quality import fit_quality_model
from tests.comparison import to_sorted_pandas, rows

LABELS = "doc_id bigint, quality int"


def test_boosted_trees_learn_xor_and_match_naive_traversal(rng):
    matrix = rng.normal(size=(3000, 4)).astype(np.float32)
    labels = (matrix[:, 0] > 0.3) ^ (matrix[:, 1] > -0.4)
    model = fit_boosted_trees(matrix[:2000], labels[:2000])
    assert ((model.probability(matrix[2000:]) > 0.5) == labels[2000:]).mean() > 0.96

    def traverse_trees(row):
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + 1 + int(row[features[node]] > thresholds[node])
            yield leaves[node - len(features)]

    expected = [model.prior + sum(traverse_trees(row)) for row in matrix[:20]]
    np.testing.assert_allclose(model.log_odds(matrix[:20]), expected)


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    scores = to_sorted_pandas(queries.quality_scores(spark, sample_dir), "doc_id")
    assert len(scores) == pq.read_metadata(f"{sample_dir}/documents.parquet").num_rows
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    eval_df = scores[scores.held_out].merge(
        pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    )
    assert (eval_df.predicted == eval_df.quality).mean() > 0.95


def test_training_and_scoring_handle_edge_cases(frame, prose):
    # The low-quality text is synthetic test data.
    texts = [prose(80) if n % 2 else prose(80).replace(" ", "$$$ ") for n in range(60)]
    edge_cases = [
        (None, prose(80)),
        (61, None),
        (62, ""),
        (63, prose(50_000)),
        (1, texts[1]),
        (64, "\n"),
    ]
    records = [(*row, "mine") for row in [*enumerate(texts), *edge_cases]]
    docs = frame(records, "doc_id bigint, text string, label string")
    labels = [(n, n % 2) for n in range(40)] + [(None, 0), (1, 1), (3, None), (5, 7)]
    model = fit_quality_model(docs, frame(labels, LABELS), max_examples=30)
    scored = rows(docs.select("doc_id", model.score("text")))
    scores = dict(scored)
    assert len(scored) == 66 and len(set(scored)) == 65
    assert [scores[n] > 0.5 for n in range(60)] == [False, True] * 30
    assert 0 <= scores[61] == scores[62] <= 1 and 0 <= scores[63] <= 1


def test_empty_training_set_gives_neutral_score(frame):
    docs = frame([(1, "text")], "doc_id bigint, text string")
    model = fit_quality_model(docs.limit(0), frame([], LABELS))
    assert rows(docs.select(model.score("text"))) == [(0.5,)]
    assert rows(docs.limit(0).select(model.score("text"))) == []

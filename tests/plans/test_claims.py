import numpy as np
import pandas as pd
import pytest

from tabulyst.plans import claims
from tabulyst.plans.claims import columns
from tests import brute_force
from tests.comparison import to_sorted_pandas, rows


def test_all_levels_effect_estimates_match_pseudo_inverse(spark, odd_dir):
    model_columns = [
        *columns.SELECTED_NUMERIC_FEATURES,
        *columns.SELECTED_CATEGORICAL_FEATURES,
        columns.AMOUNT_COLUMN,
    ]
    valid_claims = pd.read_parquet(f"{odd_dir}/insurance_claims.parquet")[
        model_columns
    ].dropna()
    numeric = valid_claims[list(columns.SELECTED_NUMERIC_FEATURES)]
    features = ((numeric - numeric.min()) / (numeric.max() - numeric.min())).join(
        pd.get_dummies(
            valid_claims[list(columns.SELECTED_CATEGORICAL_FEATURES)], prefix_sep="="
        )
    )
    coefficients, std_errors, _ = brute_force.least_squares(
        features, valid_claims[columns.AMOUNT_COLUMN]
    )

    result = (
        claims.claim_effect_estimates(spark, odd_dir)
        .toPandas()
        .set_index(["model", "term"])
    )
    actual = result.loc["all_levels"].loc[["intercept", *features]]
    np.testing.assert_allclose(actual.coefficient, coefficients)
    np.testing.assert_allclose(actual.std_error, std_errors)
    assert set(actual.residual_df) == {len(valid_claims) - len(actual) + 3}
    assert len(result.loc["numeric"]) == 3


def test_amount_models_predict_held_out_claims(spark, sample_dir, output_dir, report):
    result = to_sorted_pandas(
        claims.claim_amount_models(spark, sample_dir, output_dir), "claim_id"
    )
    all_claims = pd.read_parquet(f"{sample_dir}/insurance_claims.parquet").sort_values(
        "claim_id"
    )
    valid_claims = all_claims.drop(columns=["claim_id", "customer_code"]).dropna()
    is_train = (result.split == "train").values
    test = result[result.split == "test"]
    assert len(test) == -(-len(valid_claims) // 10)

    codes = valid_claims[list(columns.SELECTED_CATEGORICAL_FEATURES)].rank(
        method="dense"
    )
    dummies = {
        v: valid_claims[name] == v
        for name, levels in columns.SELECTED_CATEGORY_LEVELS.items()
        for v in levels
    }
    feature_sets = {
        "codes": valid_claims[list(columns.SELECTED_NUMERIC_FEATURES)].join(codes),
        "dummies": valid_claims[list(columns.SELECTED_NUMERIC_FEATURES)].assign(
            **dummies
        ),
        "full": pd.get_dummies(valid_claims.drop(columns=columns.AMOUNT_COLUMN)),
    }
    for name, features in feature_sets.items():
        _, _, residuals = brute_force.least_squares(
            features[is_train], result.actual[is_train]
        )
        errors = result.actual - result[f"{name}_prediction"]
        np.testing.assert_allclose(errors[is_train], residuals, atol=1e-5)

    r_squared = report("test_metrics").set_index("model").r_squared
    assert r_squared.tree == pytest.approx(
        brute_force.r_squared(test.actual, test.tree_prediction)
    )
    assert r_squared.tree > 0.4 and r_squared.dummies > r_squared.codes
    assert len(report("left_out")) == len(all_claims) - len(valid_claims)
    assert set(report("coefficients").model) == {"codes", "dummies", "full"}


def test_csv_ingest_sanitizes_column_names(spark, tmp_path, output_dir, report):
    path = tmp_path / "claims.csv"
    path.write_text('Claim Id,Two-Door,Total Amount\n1,"yes, ""new""",10.5\n2,,7\n')
    assert rows(claims.ingest_claim_csv(spark, str(path), output_dir)) == [
        (0, "ClaimId", "integer", 2),
        (1, "Two_Door", "string", 1),
        (2, "TotalAmount", "double", 2),
    ]
    assert report("claims").TotalAmount.sum() == 17.5


def test_amount_models_handle_high_cardinality_dates(spark, sample_dir, tmp_path):
    pdf = pd.read_parquet(f"{sample_dir}/insurance_claims.parquet").dropna()
    pdf = pdf.sample(8400, replace=True, random_state=1).assign(claim_id=range(8400))
    day = pdf.claim_id % 4200
    pdf = pdf.assign(
        effective_to_date=day.astype(str), total_claim_amount=day % 7 * 100.0
    )
    pdf.to_parquet(tmp_path / "insurance_claims.parquet", index=False)
    train = to_sorted_pandas(
        claims.claim_amount_models(spark, str(tmp_path)).where("split = 'train'"),
        "actual",
    )
    np.testing.assert_allclose(train.full_prediction, train.actual, atol=1e-5)

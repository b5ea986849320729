"""Credit card accounts: data preparation, default risk models and model evaluation."""

from tabulyst.plans.credit.accounts import credit_sheet_ingest
from tabulyst.plans.credit.models import (
    credit_adaboost_scores,
    credit_best_first_forest,
    credit_extra_trees_scores,
    credit_feature_importance,
    credit_gradient_boosting_scores,
    credit_tree_nodes,
)
from tabulyst.plans.credit.preparation import (
    credit_correlation_matrix,
    credit_default_correlations,
    credit_feature_matrix,
    credit_fold_assignment,
    credit_histograms,
    credit_numeric_summary,
    credit_profile_indicators,
    credit_stratified_split,
)
from tabulyst.plans.credit.scorecards import (
    credit_roc_pr_curves,
    credit_scorecard_comparison,
    credit_scorecard_confusion,
    credit_threshold_sweep,
)
from tabulyst.plans.credit.scoring import credit_stream_scoring

__all__ = [
    "credit_adaboost_scores",
    "credit_best_first_forest",
    "credit_correlation_matrix",
    "credit_default_correlations",
    "credit_extra_trees_scores",
    "credit_feature_importance",
    "credit_feature_matrix",
    "credit_fold_assignment",
    "credit_gradient_boosting_scores",
    "credit_histograms",
    "credit_numeric_summary",
    "credit_profile_indicators",
    "credit_roc_pr_curves",
    "credit_scorecard_comparison",
    "credit_scorecard_confusion",
    "credit_sheet_ingest",
    "credit_stratified_split",
    "credit_stream_scoring",
    "credit_threshold_sweep",
    "credit_tree_nodes",
]

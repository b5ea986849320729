"""Motor insurance claim jobs: profiling, feature screening and claim amount models."""

from tabulyst.plans.claims.exploration import (
    claim_box_stats,
    claim_category_summary,
    claim_column_profile,
    claim_correlation_matrix,
    claim_driver_screen,
    claim_incomplete_rows,
    claim_level_medians,
    claim_numeric_summary,
)
from tabulyst.plans.claims.ingest import ingest_claim_csv
from tabulyst.plans.claims.models import (
    claim_amount_models,
    claim_effect_estimates,
    claim_label_encode_scale,
)

__all__ = [
    "claim_amount_models",
    "claim_box_stats",
    "claim_category_summary",
    "claim_column_profile",
    "claim_correlation_matrix",
    "claim_driver_screen",
    "claim_effect_estimates",
    "claim_incomplete_rows",
    "claim_label_encode_scale",
    "claim_level_medians",
    "claim_numeric_summary",
    "ingest_claim_csv",
]

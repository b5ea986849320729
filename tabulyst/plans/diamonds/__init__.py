"""Diamond dataset jobs: CSV ingestion, numeric conversion and price modelling."""

from tabulyst.plans.diamonds.cells import (
    diamond_column_summary,
    diamond_incomplete_rows,
    ingest_diamond_csv,
)
from tabulyst.plans.diamonds.pricing import (
    diamond_elastic_net,
    diamond_fit_metrics,
    diamond_forest_tuning,
    diamond_price_prediction,
)

__all__ = [
    "diamond_column_summary",
    "diamond_elastic_net",
    "diamond_fit_metrics",
    "diamond_forest_tuning",
    "diamond_incomplete_rows",
    "diamond_price_prediction",
    "ingest_diamond_csv",
]

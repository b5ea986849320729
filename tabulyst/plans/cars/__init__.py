"""Used-car listing jobs: outlier removal, grouped aggregations and price regressions."""

from tabulyst.plans.cars.exploration import (
    car_category_counts,
    car_group_means,
    car_loss_by_distance_band,
    car_measure_histograms,
    car_measure_ranges,
    car_price_pivot,
    car_scatter_density,
    car_trimmed_box_stats,
)
from tabulyst.plans.cars.listings import (
    car_listings_prepare,
    car_trim_audit,
    car_whisker_trim,
)
from tabulyst.plans.cars.regressions import (
    car_fit_summary,
    car_price_drivers,
    car_residual_diagnostics,
)

__all__ = [
    "car_category_counts",
    "car_fit_summary",
    "car_group_means",
    "car_listings_prepare",
    "car_loss_by_distance_band",
    "car_measure_histograms",
    "car_measure_ranges",
    "car_price_drivers",
    "car_price_pivot",
    "car_residual_diagnostics",
    "car_scatter_density",
    "car_trim_audit",
    "car_trimmed_box_stats",
    "car_whisker_trim",
]

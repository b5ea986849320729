"""Electricity demand: export files, history, client segments and day types."""

from tabulyst.plans.demand.days import (
    load_calendar_breakdown,
    load_daily_curves,
    load_day_count_sweep,
    load_day_count_sweep_approx,
    load_day_projection,
    load_day_types,
    load_meter_windows,
    load_typical_days,
)
from tabulyst.plans.demand.exports import (
    load_export_ingest,
    load_export_upsert,
    report_export_profiles,
)
from tabulyst.plans.demand.history import (
    load_active_readings,
    load_calendar_coverage,
    load_client_summary,
    load_first_last_readings,
    load_quartiles_approx,
    load_time_slice,
    load_year_coverage,
)
from tabulyst.plans.demand.segments import (
    load_average_profiles,
    load_client_segments,
    load_cluster_count_sweep,
    load_meter_shapes,
    load_segment_projection,
    load_stream_profiles,
)

__all__ = [
    "load_active_readings",
    "load_average_profiles",
    "load_calendar_breakdown",
    "load_calendar_coverage",
    "load_client_segments",
    "load_client_summary",
    "load_cluster_count_sweep",
    "load_daily_curves",
    "load_day_count_sweep",
    "load_day_count_sweep_approx",
    "load_day_projection",
    "load_day_types",
    "load_export_ingest",
    "load_export_upsert",
    "load_first_last_readings",
    "load_meter_shapes",
    "load_meter_windows",
    "load_quartiles_approx",
    "load_segment_projection",
    "load_stream_profiles",
    "load_time_slice",
    "load_typical_days",
    "load_year_coverage",
    "report_export_profiles",
]

"""Linear regression: least squares with inference, residual diagnostics and the elastic net."""

from tabulyst.operators.linear.diagnostics import residual_diagnostics
from tabulyst.operators.linear.elastic_net import ElasticNetFit, fit_elastic_net
from tabulyst.operators.linear.inference import coefficient_table, fit_summary
from tabulyst.operators.linear.least_squares import (
    LinearFit,
    LinearModel,
    fit_least_squares,
)

__all__ = [
    "ElasticNetFit",
    "LinearFit",
    "LinearModel",
    "coefficient_table",
    "fit_elastic_net",
    "fit_least_squares",
    "fit_summary",
    "residual_diagnostics",
]

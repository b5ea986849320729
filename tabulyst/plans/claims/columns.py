"""Columns of the motor insurance claims table, grouped by role."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulyst.sources.tables import read_table

AMOUNT_COLUMN = "total_claim_amount"
CATEGORICAL_COLUMNS = (
    "state_name",
    "response",
    "coverage",
    "education",
    "effective_to_date",
    "employment_status",
    "gender",
    "location_code",
    "marital_status",
    "policy_type",
    "policy_name",
    "renew_offer_type",
    "sales_channel",
    "vehicle_class",
    "vehicle_size",
)
NUMERIC_FEATURES = (
    "monthly_premium_auto",
    "customer_lifetime_value",
    "months_since_last_claim",
    "months_since_policy_inception",
    "number_of_policies",
    "number_of_open_complaints",
    "income",
)
NUMERIC_COLUMNS = (*NUMERIC_FEATURES, AMOUNT_COLUMN)

# The numeric features and category levels most strongly correlated with the claim amount.
SELECTED_NUMERIC_FEATURES = ("monthly_premium_auto", "income")
SELECTED_CATEGORY_LEVELS = {
    "location_code": ("Rural", "Suburban"),
    "employment_status": ("Employed", "Unemployed"),
    "vehicle_class": ("Luxury Car", "Luxury SUV"),
}
SELECTED_CATEGORICAL_FEATURES = tuple(SELECTED_CATEGORY_LEVELS)


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``insurance_claims`` table."""
    return read_table(spark, data_dir, "insurance_claims")

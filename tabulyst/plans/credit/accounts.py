"""Credit card account schema, validation and spreadsheet ingestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tabulyst.operators.profile import null_counts
from tabulyst.operators.table import is_complete_row
from tabulyst.sources.sheets import parse_integer_sheets
from tabulyst.sources.sinks import publish_tables
from tabulyst.sources.tables import read_table

TABLE = "credit_accounts"
# Monthly columns, most recent first. There is no ``pay_1`` status column.
STATUS_COLUMNS = ("pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6")
BILL_COLUMNS = tuple(f"bill_amt{month}" for month in range(1, 7))
PAYMENT_COLUMNS = tuple(f"pay_amt{month}" for month in range(1, 7))

DEMOGRAPHIC_COLUMNS = ("sex", "education", "marriage")
FEATURES = (
    "limit_bal",
    *DEMOGRAPHIC_COLUMNS,
    "age",
    *STATUS_COLUMNS,
    *BILL_COLUMNS,
    *PAYMENT_COLUMNS,
)
CATEGORICAL_COLUMNS = (*DEMOGRAPHIC_COLUMNS, *STATUS_COLUMNS)
NUMERIC_COLUMNS = ("limit_bal", "age", *BILL_COLUMNS, *PAYMENT_COLUMNS)
TARGET_COLUMN = "default_next_month"
ACCOUNT_SCHEMA = ", ".join(
    ["account_id bigint", *(f"{name} int" for name in (*FEATURES, TARGET_COLUMN))]
)
# Maps column names to spreadsheet headers where the two differ.
SHEET_HEADERS = {"account_id": "id", TARGET_COLUMN: "default payment next month"}


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``credit_accounts`` table."""
    return read_table(spark, data_dir, TABLE)


def read_valid_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accounts and filter them with :func:`select_valid_accounts`."""
    return select_valid_accounts(read_accounts(spark, data_dir))


def select_labelled_accounts(accounts: DataFrame) -> DataFrame:
    """Select accounts whose target is 0 or 1, and copy the target to ``label``."""
    return accounts.filter(_is_labelled()).withColumn("label", col(TARGET_COLUMN))


def select_valid_accounts(accounts: DataFrame) -> DataFrame:
    """Return the ID, features and ``label`` of labelled accounts with no missing features."""
    complete_accounts = accounts.filter(is_complete_row(accounts, FEATURES))
    return select_labelled_accounts(complete_accounts).select(
        "account_id", *FEATURES, "label"
    )


def completeness_reports(accounts: DataFrame) -> dict[str, DataFrame]:
    """Report null counts (``missing_values``) and rows excluded from modelling (``left_out``)."""
    is_valid = is_complete_row(accounts, FEATURES) & _is_labelled().eqNullSafe(True)
    return {
        "missing_values": null_counts(accounts),
        "left_out": accounts.filter(~is_valid),
    }


def credit_sheet_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw spreadsheet rows into a typed accounts table.

    Publishes and returns ``accounts``. Also publishes the rejected rows as ``quarantine`` and
    each sheet's missing columns as ``headers``.
    """
    sheet_rows = read_table(spark, data_dir, "credit_sheet_rows")
    sheets = parse_integer_sheets(
        sheet_rows, StructType.fromDDL(ACCOUNT_SCHEMA), SHEET_HEADERS
    )
    tables = {
        "accounts": sheets.rows,
        "quarantine": sheets.quarantine,
        "headers": sheets.headers,
    }
    return publish_tables(tables, output_dir)["accounts"]


def _is_labelled() -> Column:
    return col(TARGET_COLUMN).isin(0, 1)

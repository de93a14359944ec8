"""Declared schemas of the six raw source tables and a reader for them.

Column names keep the sources' own styles (snake_case, Title_Case). Every column is nullable:
the feeds promise very little, and the jobs handle NULL explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from finlytics.workspace import CATALOG


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LONG, INT, DBL, STR = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
DATE, TS = T.DateType(), T.TimestampType()

CUSTOMER_TRANSACTIONS = _schema(
    ("transaction_id", LONG), ("customer_id", LONG), ("txn_timestamp", STR), ("amount", DBL),
    ("merchant_category", STR), ("channel", STR), ("branch_id", STR), ("is_international", INT),
)
CARD_PAYMENTS = _schema(
    ("payment_id", LONG), ("card_id", LONG), ("transaction_time", TS),
    ("transaction_amount", DBL), ("merchant_type", STR), ("is_fraud", INT),
    ("latitude", DBL), ("longitude", DBL), ("received_at", TS),
)
LOAN_APPLICATIONS = _schema(
    ("loan_id", LONG), ("loan_amount", DBL), ("term", INT), ("interest_rate", DBL),
    ("annual_income", DBL), ("credit_score", INT), ("employment_length", INT), ("dti", DBL),
    ("delinq_2yrs", INT), ("revol_util", DBL), ("total_acc", INT), ("home_ownership", STR),
    ("purpose", STR), ("loan_status", INT),
)
INSURANCE_CLAIMS = _schema(
    ("Claim_ID", LONG), ("Policy_ID", LONG), ("Claim_Date", DATE), ("Claim_Amount", DBL),
    ("Claim_Status", STR), ("Age", INT), ("Region", STR), ("Premium_Amount", DBL),
)
BRANCH_PERFORMANCE = _schema(
    ("Branch_Name", STR), ("Region", STR), ("Product_Type", STR), ("Month", STR),
    ("Revenue", DBL), ("Profit", DBL), ("Customer_Satisfaction", DBL),
)
BRANCH_DIRECTORY = _schema(
    ("branch_id", STR), ("Branch_Name", STR), ("Region", STR), ("City", STR),
    ("Opened_Date", DATE), ("Branch_Status", STR), ("Staff_Count", INT),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "customer_transactions": CUSTOMER_TRANSACTIONS,
    "card_payments": CARD_PAYMENTS,
    "loan_applications": LOAN_APPLICATIONS,
    "insurance_claims": INSURANCE_CLAIMS,
    "branch_performance": BRANCH_PERFORMANCE,
    "branch_directory": BRANCH_DIRECTORY,
}


class SchemaMismatch(ValueError):
    """A source lacks documented columns or stores them with another type."""

    def __init__(self, table: str, problems: list[str]):
        self.table = table
        self.problems = problems
        super().__init__(f"{table}: " + "; ".join(problems))


def source_path(base: str, name: str) -> str:
    """Location of a source table: one Parquet file or folder below the base folder.

    A base ``catalog:<database>`` stands for the tables of that database in the catalog.
    """
    if base.startswith(CATALOG):
        return f"{base}.{name}"
    return f"{base.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a source table as stored. Column pruning and filters reach the Parquet scan."""
    path = source_path(base, name)
    return spark.table(path.removeprefix(CATALOG)) if path.startswith(CATALOG) else spark.read.parquet(path)


def check_schema(df: DataFrame, name: str, expected: T.StructType | None = None) -> DataFrame:
    """Fail naming every documented column that is missing or mistyped; extra columns pass."""
    expected = expected if expected is not None else SOURCE_SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column '{field.name}' ({field.dataType.simpleString()})")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column '{field.name}' is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(name, problems)
    return df

"""Lookup dimensions split out of the shared code list (``reference_codes``).

The code list is a small, fixed-size table (tens of rows, not growing with the
data). Joins against it are left to Spark's size-based broadcast choice: its
parquet file is far under ``spark.sql.autoBroadcastJoinThreshold``, so it is
broadcast; if it ever grew past that, the planner falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Attribute columns that carry meaning for each lookup; the others are null.
LOOKUP_ATTRIBUTES = {
    "account_type": ("group_code",),
    "account_sub_type": ("parent_code", "group_code"),
    "plan_tier": ("rank", "is_paid"),
    "transaction_type": ("group_code",),
    "transaction_status": ("is_success", "is_terminal"),
    "signup_channel": ("group_code", "is_paid"),
    "kyc_status": ("is_approved", "is_terminal"),
}
ATTRIBUTE_TYPES = (
    ("parent_code", "string"), ("group_code", "string"), ("rank", "int"), ("is_paid", "boolean"),
    ("is_success", "boolean"), ("is_terminal", "boolean"), ("is_approved", "boolean"),
)


def codes(reference_codes: DataFrame) -> DataFrame:
    """The code list with copies of a (lookup, code) collapsed to one row."""
    return reference_codes.dropDuplicates(["lookup", "code"])


def lookup_tables(reference_codes: DataFrame) -> DataFrame:
    """All lookups in one typed frame: lookup, code, label and the attributes that apply."""
    df = codes(reference_codes)
    cols = [F.col("lookup"), F.col("code"), F.col("label")]
    for name, typ in ATTRIBUTE_TYPES:
        applies = [k for k, attrs in LOOKUP_ATTRIBUTES.items() if name in attrs]
        cols.append(
            F.when(F.col("lookup").isin(*applies), F.col(name).cast(typ)).otherwise(
                F.lit(None).cast(typ)).alias(name)
        )
    return df.where(F.col("lookup").isin(*LOOKUP_ATTRIBUTES)).select(*cols)


def lookup(reference_codes: DataFrame, name: str) -> DataFrame:
    """One lookup dimension: code, label and its attributes."""
    attrs = LOOKUP_ATTRIBUTES[name]
    return (codes(reference_codes).where(F.col("lookup") == name)
            .select("code", "label", *attrs))

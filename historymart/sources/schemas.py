"""Declared schemas of the lending source tables, the stored history and the rule table.

Files are always read with these schemas (never inferred), so a file with an extra or
re-typed column cannot silently change a job's types.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMER_KEY = "customer_id"
LOAN_KEY = "loan_id"

# The nine columns of the customer source table, in source order.
CUSTOMER_COLUMNS = [
    "customer_id", "full_name", "email", "city", "risk_tier",
    "member_since", "updated_at", "synced_at", "is_deleted",
]
# Attributes a change can alter (the key and the loader's columns excluded).
CUSTOMER_ATTRIBUTES = ["full_name", "email", "city", "risk_tier", "member_since", "is_deleted"]
# The stored history: surrogate key, the nine source columns, validity interval.
HISTORY_COLUMNS = ["version_key", *CUSTOMER_COLUMNS, "valid_from", "valid_to"]
LOAN_COLUMNS = [
    "loan_id", "customer_id", "loan_type", "principal_amount",
    "origination_date", "status", "synced_at",
]
CDC_COLUMNS = [
    "change_id", "customer_id", "op", "changed_at", "received_at",
    "full_name", "email", "city", "risk_tier", "member_since", "updated_at", "is_deleted",
]

_customer_fields = [
    T.StructField("customer_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("risk_tier", T.StringType()),
    T.StructField("member_since", T.DateType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("synced_at", T.TimestampNTZType()),
    T.StructField("is_deleted", T.BooleanType()),
]

CUSTOMER_SCHEMA = T.StructType(_customer_fields)

CUSTOMER_EXTRACTS_SCHEMA = T.StructType(
    _customer_fields + [T.StructField("extracted_at", T.TimestampNTZType())])

CUSTOMER_HISTORY_SCHEMA = T.StructType(
    [T.StructField("version_key", T.StringType())]
    + _customer_fields
    + [T.StructField("valid_from", T.TimestampNTZType()),
       T.StructField("valid_to", T.TimestampNTZType())])

CUSTOMER_CDC_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("risk_tier", T.StringType()),
    T.StructField("member_since", T.DateType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("is_deleted", T.BooleanType()),
])

LOANS_SCHEMA = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("loan_type", T.StringType()),
    T.StructField("principal_amount", T.DecimalType(14, 2)),
    T.StructField("origination_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("synced_at", T.TimestampNTZType()),
])

QUALITY_RULES_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("accepted_values", T.ArrayType(T.StringType())),
    T.StructField("warn_after_hours", T.IntegerType()),
    T.StructField("error_after_hours", T.IntegerType()),
])

TABLE_SCHEMAS = {
    "customer_extracts": CUSTOMER_EXTRACTS_SCHEMA,
    "customer_history": CUSTOMER_HISTORY_SCHEMA,
    "customer_cdc": CUSTOMER_CDC_SCHEMA,
    "loans": LOANS_SCHEMA,
    "quality_rules": QUALITY_RULES_SCHEMA,
}

# Allowed values of the lending domain's categorical columns.
RISK_TIERS = ["Standard", "Premium", "High-Risk"]
LOAN_TYPES = ["Personal", "SMB", "Home", "Auto"]
LOAN_STATUSES = ["active", "closed", "defaulted"]

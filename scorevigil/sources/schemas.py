"""Schema definitions for the source tables."""

from __future__ import annotations

from collections.abc import Iterable

IDENTITY_FLAGS = (
    "risk_summary_identity_high",
    "risk_summary_identity_medium",
    "risk_summary_identity_low",
)

SCHEMAS: dict[str, dict[str, str]] = {
    "customers": {"id": "bigint", "high_confidence_fraud_indicator": "boolean"},
    "customer_applications": {
        "id": "bigint",
        "product_type": "string",
        "partner": "string",
    },
    "loans": {
        "id": "bigint",
        "customer_application_id": "bigint",
        "customer_id": "bigint",
        "created_date": "timestamp_ntz",
        "status": "string",
        "state": "string",
        "payment_method": "string",
        "loan_amount": "decimal(18,2)",
        "created_at": "timestamp_ntz",
        "amount_cents": "bigint",
        "loan_processing_start_time": "timestamp_ntz",
    },
    "fraud_decisions": {
        "id": "bigint",
        "customer_application_id": "bigint",
        "created_at": "timestamp_ntz",
        "model_scores": "string",
        "loaded_at": "timestamp_ntz",
    },
    "customer_fraud_reasons": {
        "customer_id": "bigint",
        "customer_fraud_reason_type_id": "bigint",
        "created_at": "timestamp_ntz",
    },
    "fraud_reason_types": {"id": "bigint", "name": "string"},
    "confirmed_fraud_logs": {
        "id": "bigint",
        "customer_id": "bigint",
        "created_at": "timestamp_ntz",
    },
    "identity_risk": {
        "customer_application_id": "bigint",
        "row_num_recent": "int",
        **dict.fromkeys(IDENTITY_FLAGS, "int"),
    },
    "installments": {
        "loan_id": "bigint",
        "installment_number": "int",
        "installment_date": "timestamp_ntz",
    },
    "loan_extracts": {
        "id": "bigint",
        "loan_id": "bigint",
        "extracted_at": "timestamp_ntz",
        "created_date": "string",
        "status": "string",
        "loan_amount": "string",
    },
}

# The column recording when a row became available, for point-in-time reads. Other tables count as always available.
AS_OF_COLUMNS = {
    "loans": "created_date",
    "fraud_decisions": "loaded_at",
    "customer_fraud_reasons": "created_at",
    "confirmed_fraud_logs": "created_at",
}


def declared_schema(table: str, columns: Iterable[str] | None = None) -> str:
    """Return a table's schema as a DDL string, optionally limited to ``columns``."""
    column_types = SCHEMAS[table]
    return ", ".join(
        f"{column} {column_types[column]}" for column in columns or column_types
    )

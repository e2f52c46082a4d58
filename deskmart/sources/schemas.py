"""Raw source schemas and accepted values for their categorical columns."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE, TIMESTAMP = DateType(), TimestampNTZType()

# Ticket statuses in lifecycle order, ticket priorities from low to high, and legal entity types.
STATUSES = ("open", "pending", "resolved", "closed")
PRIORITIES = ("low", "medium", "high", "urgent")
ENTITY_TYPES = ("individual", "trust", "corporate", "pension_fund", "foundation")

ACTIVE_STATUSES = ("open", "pending")
SOLVED_STATUSES = ("resolved", "closed")
HIGH_PRIORITIES = ("high", "urgent")


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TICKET_COLUMN_TYPES = {
    "ticket_id": BIGINT,
    "requester_email": TEXT,
    "requester_name": TEXT,
    "subject": TEXT,
    "status": TEXT,
    "priority": TEXT,
    "created_at": TIMESTAMP,
    "resolved_at": TIMESTAMP,
    "tags": TEXT,
    "partner_label": TEXT,
}
TICKET_COLUMNS = tuple(_TICKET_COLUMN_TYPES)

SCHEMAS = {
    "tickets": _schema(**_TICKET_COLUMN_TYPES),
    "ticket_updates": _schema(
        **_TICKET_COLUMN_TYPES, updated_at=TIMESTAMP, received_at=TIMESTAMP
    ),
    "ticket_status_history": _schema(
        change_id=BIGINT,
        ticket_id=BIGINT,
        status=TEXT,
        changed_at=TIMESTAMP,
        changed_by=TEXT,
        received_at=TIMESTAMP,
    ),
    "ticket_export_lines": _schema(line_id=BIGINT, file_name=TEXT, line_text=TEXT),
    "investors": _schema(
        investor_id=TEXT,
        user_id=TEXT,
        email=TEXT,
        full_name=TEXT,
        entity_id=TEXT,
        country=TEXT,
        created_at=TIMESTAMP,
        relationship_manager_id=TEXT,
    ),
    "entities": _schema(
        entity_id=TEXT,
        entity_name=TEXT,
        partner_id=TEXT,
        entity_type=TEXT,
        kyc_status=TEXT,
    ),
    "partners": _schema(partner_id=TEXT, partner_name=TEXT, partner_type=TEXT),
    "relationship_managers": _schema(
        rm_id=TEXT, partner_id=TEXT, name=TEXT, email=TEXT
    ),
    "fund_closes": _schema(
        close_id=TEXT,
        fund_id=TEXT,
        fund_name=TEXT,
        partner_id=TEXT,
        close_number=INT,
        scheduled_close_date=DATE,
        close_status=TEXT,
        total_committed_aum=BIGINT,
    ),
    "commitments": _schema(
        commitment_id=BIGINT,
        investor_id=TEXT,
        close_id=TEXT,
        amount=BIGINT,
        committed_at=TIMESTAMP,
    ),
    "countries": _schema(
        cca3=TEXT,
        common_name=TEXT,
        official_name=TEXT,
        cca2=TEXT,
        region=TEXT,
        subregion=TEXT,
        primary_timezone=TEXT,
    ),
    "country_aliases": _schema(
        rule_id=BIGINT, match_kind=TEXT, match_text=TEXT, cca3=TEXT
    ),
    "country_wealth": _schema(cca3=TEXT, addressable_wealth=BIGINT),
}

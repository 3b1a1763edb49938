"""Declared schemas of the five support tables (column order as in the files).

Readers pass these schemas; nothing is inferred.  ``LOCALE_COLUMNS`` maps the
Portuguese file headers to the canonical column names.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, D, B, I = T.StringType(), T.TimestampType(), T.DateType(), T.BooleanType(), T.IntegerType()
ARR = T.ArrayType(T.StringType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS = {
    "companies": _schema(("company_id", S), ("company_name", S), ("tax_id", S), ("segment", S), ("company_size", S),
                         ("contract_start_date", D), ("monthly_transaction_volume", T.DecimalType(15, 2)),
                         ("status", S), ("churn_risk_score", T.DecimalType(3, 2)), ("created_at", TS)),
    "customers": _schema(("customer_id", S), ("company_id", S), ("customer_name", S), ("email", S), ("ssn", S),
                         ("birth_date", D), ("phone", S), ("role", S), ("created_at", TS)),
    "agents": _schema(("agent_id", S), ("agent_name", S), ("email", S), ("team", S), ("specialization", S),
                      ("hire_date", D), ("avg_csat", T.DecimalType(3, 2)), ("tickets_resolved", I), ("status", S),
                      ("created_at", TS)),
    "tickets": _schema(("ticket_id", S), ("company_id", S), ("customer_id", S), ("agent_id", S), ("created_at", TS),
                       ("updated_at", TS), ("closed_at", TS), ("status", S), ("priority", S), ("category", S),
                       ("subcategory", S), ("channel", S), ("subject", S), ("description", S), ("tags", ARR),
                       ("resolution_time_hours", T.DecimalType(10, 2)), ("first_response_time_minutes", I),
                       ("sla_breached", B), ("nps_score", I), ("csat_score", T.DecimalType(3, 2)), ("sentiment", S),
                       ("escalated", B), ("reopened_count", I), ("related_ticket_ids", ARR)),
    "ticket_interactions": _schema(("interaction_id", S), ("ticket_id", S), ("interaction_timestamp", TS),
                                   ("author_type", S), ("author_id", S), ("author_name", S), ("message", S),
                                   ("interaction_type", S), ("channel", S), ("attachments", ARR)),
}

# Required (NOT NULL) columns per table; a row missing one after typing is quarantined.
REQUIRED = {
    "companies": ["company_id", "company_name", "tax_id"],
    "customers": ["customer_id", "company_id", "customer_name", "email"],
    "agents": ["agent_id", "agent_name", "email"],
    "tickets": ["ticket_id", "company_id", "customer_id", "created_at", "status", "priority", "category", "channel",
                "subject", "description"],
    "ticket_interactions": ["interaction_id", "ticket_id", "interaction_timestamp", "author_type", "message"],
}

# File header → canonical column, per locale.
LOCALE_COLUMNS = {
    "en": {},
    "pt": {"cnpj": "tax_id", "cpf": "ssn"},
}

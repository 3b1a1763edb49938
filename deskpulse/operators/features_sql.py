"""Reference SQL (DuckDB dialect) for the per-company feature groups.

Views are named as the tables; the as-of date is 2026-01-15, so the 30-, 60-
and 90-day windows start at midnight of 2025-12-16, 2025-11-16 and 2025-10-17.
"""

from __future__ import annotations

from deskpulse.operators.reports_sql import TICKETS

VOLUME_FEATURES_SQL = f"""WITH {TICKETS.replace('reopened_count', 'reopened_count, tags')}
SELECT company_id, count(*) AS total_tickets,
  count(*) FILTER (WHERE status = 'OPEN') AS tickets_open,
  count(*) FILTER (WHERE status = 'CLOSED') AS tickets_closed,
  count(*) FILTER (WHERE status = 'PENDING_CUSTOMER') AS tickets_pending_customer,
  count(*) FILTER (WHERE status = 'RESOLVED') AS tickets_resolved,
  count(*) FILTER (WHERE priority = 'HIGH') AS tickets_high_priority,
  count(*) FILTER (WHERE priority = 'MEDIUM') AS tickets_medium_priority,
  count(*) FILTER (WHERE priority = 'LOW') AS tickets_low_priority,
  count(*) FILTER (WHERE priority = 'CRITICAL') AS tickets_critical,
  count(*) FILTER (WHERE category = 'COMPLAINT') AS tickets_complaint,
  count(*) FILTER (WHERE category = 'TECHNICAL') AS tickets_technical,
  count(*) FILTER (WHERE category = 'FINANCIAL') AS tickets_financial,
  count(*) FILTER (WHERE sla_breached) AS tickets_sla_breached,
  count(*) FILTER (WHERE escalated) AS tickets_escalated,
  sum(reopened_count) AS total_reopened_count,
  count(*) FILTER (WHERE list_contains(tags, 'CHURN_RISK')) AS tickets_churn_risk_tag
FROM tk GROUP BY company_id ORDER BY company_id"""

SATISFACTION_FEATURES_SQL = f"""WITH {TICKETS}
SELECT company_id,
  avg(CAST(nps_score AS DOUBLE)) AS avg_nps_score, CAST(min(nps_score) AS DOUBLE) AS min_nps_score,
  CAST(max(nps_score) AS DOUBLE) AS max_nps_score, count(nps_score) AS nps_responses_count,
  avg(CAST(csat_score AS DOUBLE)) AS avg_csat_score, CAST(min(csat_score) AS DOUBLE) AS min_csat_score,
  CAST(max(csat_score) AS DOUBLE) AS max_csat_score, count(csat_score) AS csat_responses_count,
  count(*) FILTER (WHERE sentiment = 'VERY_NEGATIVE') AS sentiment_very_negative_count,
  count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS sentiment_negative_count,
  count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS sentiment_neutral_count,
  count(*) FILTER (WHERE sentiment = 'POSITIVE') AS sentiment_positive_count,
  count(*) FILTER (WHERE sentiment = 'VERY_POSITIVE') AS sentiment_very_positive_count
FROM tk GROUP BY company_id ORDER BY company_id"""

TIMING_FEATURES_SQL = f"""WITH {TICKETS}
SELECT company_id,
  avg(CAST(resolution_time_hours AS DOUBLE)) AS avg_resolution_time_hours,
  CAST(max(resolution_time_hours) AS DOUBLE) AS max_resolution_time_hours,
  CAST(min(resolution_time_hours) AS DOUBLE) AS min_resolution_time_hours,
  stddev_samp(CAST(resolution_time_hours AS DOUBLE)) AS std_resolution_time_hours,
  avg(CAST(first_response_time_minutes AS DOUBLE)) AS avg_first_response_time_minutes,
  CAST(max(first_response_time_minutes) AS DOUBLE) AS max_first_response_time_minutes,
  CAST(date_diff('day', CAST(max(created_at) AS DATE), DATE '2026-01-15') AS INTEGER) AS days_since_last_ticket,
  CAST(date_diff('day', CAST(min(created_at) AS DATE), DATE '2026-01-15') AS INTEGER) AS days_since_first_ticket
FROM tk GROUP BY company_id ORDER BY company_id"""


def _window(n: int, start: str) -> str:
    w = f"created_at >= TIMESTAMP '{start} 00:00:00'"
    return f"""count(*) FILTER (WHERE {w}) AS tickets_last_{n}_days,
  count(*) FILTER (WHERE {w} AND status = 'OPEN') AS tickets_open_last_{n}_days,
  count(*) FILTER (WHERE {w} AND sla_breached) AS tickets_sla_breached_last_{n}_days,
  count(*) FILTER (WHERE {w} AND category = 'COMPLAINT') AS tickets_complaint_last_{n}_days,
  avg(CAST(nps_score AS DOUBLE)) FILTER (WHERE {w}) AS avg_nps_last_{n}_days,
  avg(CAST(csat_score AS DOUBLE)) FILTER (WHERE {w}) AS avg_csat_last_{n}_days"""


WINDOW_FEATURES_SQL = f"""WITH {TICKETS}
SELECT company_id, {_window(30, '2025-12-16')}, {_window(60, '2025-11-16')}, {_window(90, '2025-10-17')}
FROM tk GROUP BY company_id ORDER BY company_id"""

INTERACTION_FEATURES_SQL = f"""WITH {TICKETS},
n AS (SELECT ticket_id, count(DISTINCT interaction_id) AS k FROM ticket_interactions GROUP BY ticket_id)
SELECT t.company_id, avg(CAST(n.k AS DOUBLE)) AS avg_interactions_per_ticket, max(n.k) AS max_interactions_per_ticket
FROM tk t JOIN n ON n.ticket_id = t.ticket_id GROUP BY t.company_id ORDER BY t.company_id"""

TRAINING_SET_SIMPLE_SQL = f"""WITH {TICKETS},
per AS (SELECT company_id, count(*) AS n, count(*) FILTER (WHERE status = 'OPEN') AS o,
          avg(CAST(nps_score AS DOUBLE)) AS nps, avg(CAST(csat_score AS DOUBLE)) AS csat,
          count(*) FILTER (WHERE sla_breached) AS b, count(*) FILTER (WHERE category = 'COMPLAINT') AS c,
          count(*) FILTER (WHERE sentiment IN ('NEGATIVE', 'VERY_NEGATIVE')) AS neg
        FROM tk GROUP BY company_id)
SELECT co.company_id, CAST(coalesce(n, 0) AS DOUBLE) AS total_tickets, CAST(coalesce(o, 0) AS DOUBLE) AS tickets_open,
  coalesce(nps, 0.0) AS avg_nps_score, coalesce(csat, 0.0) AS avg_csat_score,
  CAST(coalesce(b, 0) AS DOUBLE) AS tickets_sla_breached, CAST(coalesce(c, 0) AS DOUBLE) AS tickets_complaint,
  CAST(coalesce(neg, 0) AS DOUBLE) AS tickets_negative,
  CASE WHEN co.churn_risk_score > 0.70 THEN 1 ELSE 0 END AS label
FROM companies co LEFT JOIN per p ON p.company_id = co.company_id
WHERE co.churn_risk_score IS NOT NULL ORDER BY co.company_id"""

RISK_FACTORS_SQL = f"""WITH {TICKETS},
per AS (SELECT company_id, count(*) AS n, count(*) FILTER (WHERE category = 'COMPLAINT') AS c,
          count(*) FILTER (WHERE sla_breached) AS b,
          count(*) FILTER (WHERE sentiment IN ('NEGATIVE', 'VERY_NEGATIVE')) AS neg,
          avg(CAST(nps_score AS DOUBLE)) AS nps
        FROM tk GROUP BY company_id)
SELECT co.company_id, co.company_name, coalesce(c, 0) AS tickets_complaint,
  CASE WHEN n > 0 THEN b / n ELSE 0.0 END AS sla_breach_rate,
  CASE WHEN n > 0 THEN neg / n ELSE 0.0 END AS negative_sentiment_rate, nps AS avg_nps_score
FROM companies co LEFT JOIN per p ON p.company_id = co.company_id
WHERE co.churn_risk_score > 0.7 ORDER BY tickets_complaint DESC, co.company_id"""

ORACLE_SQL = {
    "volume_features": VOLUME_FEATURES_SQL,
    "satisfaction_features": SATISFACTION_FEATURES_SQL,
    "timing_features": TIMING_FEATURES_SQL,
    "window_features": WINDOW_FEATURES_SQL,
    "interaction_features": INTERACTION_FEATURES_SQL,
    "training_set_simple": TRAINING_SET_SIMPLE_SQL,
    "risk_factors": RISK_FACTORS_SQL,
}

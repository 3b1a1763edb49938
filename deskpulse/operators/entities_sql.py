"""Reference SQL (DuckDB dialect) for the entity lookups run for every entity.

Views are named as the tables; as-of 2026-01-15 12:00:00 UTC, so the
30-day window of the lookups starts at the instant 2025-12-16 12:00:00.
"""

from __future__ import annotations

from deskpulse.operators.reports_sql import TICKETS, _mean2_dec, _mean_int, half_up

T30 = "TIMESTAMP '2025-12-16 12:00:00'"
W = f"created_at >= {T30}"
MESSAGES = """msg AS (
  SELECT DISTINCT interaction_id, ticket_id, interaction_timestamp AT TIME ZONE 'UTC' AS interaction_timestamp,
         author_type, author_id, author_name, message, interaction_type, channel, attachments
  FROM ticket_interactions)"""


def _wmean2(c: str) -> str:
    return _mean2_dec(c, W)


def _wmean_int(c: str, places: int) -> str:
    return half_up(f"sum(CASE WHEN {W} THEN {c} END)", f"count(CASE WHEN {W} THEN {c} END)", 1, places)


GET_COMPANY_INFO_SQL = f"""WITH {TICKETS},
per AS (
  SELECT company_id, count(*) AS total_tickets_all_time,
    count(*) FILTER (WHERE status = 'OPEN') AS open_tickets,
    count(*) FILTER (WHERE status = 'IN_PROGRESS') AS in_progress_tickets,
    count(*) FILTER (WHERE status = 'PENDING_CUSTOMER') AS pending_customer_tickets,
    count(*) FILTER (WHERE status = 'RESOLVED') AS resolved_tickets,
    count(*) FILTER (WHERE status = 'CLOSED') AS closed_tickets,
    count(*) FILTER (WHERE {W}) AS tickets_last_30d,
    count(*) FILTER (WHERE {W} AND priority = 'CRITICAL') AS critical_tickets_30d,
    count(*) FILTER (WHERE {W} AND priority = 'HIGH') AS high_priority_tickets_30d,
    count(*) FILTER (WHERE {W} AND sla_breached) AS sla_breached_tickets_30d,
    count(*) FILTER (WHERE {W} AND escalated) AS escalated_tickets_30d,
    count(*) FILTER (WHERE {W} AND category = 'COMPLAINT') AS complaints_30d,
    {_wmean2('resolution_time_hours')} AS avg_resolution_time_hours,
    {_wmean_int('first_response_time_minutes', 2)} AS avg_first_response_minutes,
    {_wmean2('csat_score')} AS avg_csat_score,
    {_wmean_int('nps_score', 2)} AS avg_nps_score,
    count(*) FILTER (WHERE {W} AND sentiment = 'POSITIVE') AS positive_sentiment_count,
    count(*) FILTER (WHERE {W} AND sentiment = 'NEUTRAL') AS neutral_sentiment_count,
    count(*) FILTER (WHERE {W} AND sentiment = 'NEGATIVE') AS negative_sentiment_count,
    count(*) FILTER (WHERE {W} AND sentiment = 'VERY_NEGATIVE') AS very_negative_sentiment_count,
    max(created_at) AS last_ticket_date
  FROM tk GROUP BY company_id),
cust AS (
  SELECT company_id, count(DISTINCT customer_id) AS total_customers,
    count(DISTINCT customer_id) FILTER (WHERE customer_id IN (SELECT customer_id FROM tk WHERE {W}))
      AS active_customers_30d
  FROM customers GROUP BY company_id)
SELECT c.company_id, c.company_name, c.tax_id, c.segment, c.company_size, c.contract_start_date,
  c.monthly_transaction_volume, c.status, c.churn_risk_score, c.created_at AT TIME ZONE 'UTC' AS company_created_at,
  coalesce(cu.total_customers, 0) AS total_customers, coalesce(cu.active_customers_30d, 0) AS active_customers_30d,
  coalesce(p.total_tickets_all_time, 0) AS total_tickets_all_time, coalesce(p.open_tickets, 0) AS open_tickets,
  coalesce(p.in_progress_tickets, 0) AS in_progress_tickets,
  coalesce(p.pending_customer_tickets, 0) AS pending_customer_tickets,
  coalesce(p.resolved_tickets, 0) AS resolved_tickets, coalesce(p.closed_tickets, 0) AS closed_tickets,
  coalesce(p.tickets_last_30d, 0) AS tickets_last_30d, coalesce(p.critical_tickets_30d, 0) AS critical_tickets_30d,
  coalesce(p.high_priority_tickets_30d, 0) AS high_priority_tickets_30d,
  coalesce(p.sla_breached_tickets_30d, 0) AS sla_breached_tickets_30d,
  coalesce(p.escalated_tickets_30d, 0) AS escalated_tickets_30d, coalesce(p.complaints_30d, 0) AS complaints_30d,
  p.avg_resolution_time_hours, p.avg_first_response_minutes, p.avg_csat_score, p.avg_nps_score,
  coalesce(p.positive_sentiment_count, 0) AS positive_sentiment_count,
  coalesce(p.neutral_sentiment_count, 0) AS neutral_sentiment_count,
  coalesce(p.negative_sentiment_count, 0) AS negative_sentiment_count,
  coalesce(p.very_negative_sentiment_count, 0) AS very_negative_sentiment_count,
  c.churn_risk_score > 0.7 AS is_high_churn_risk,
  coalesce(p.complaints_30d, 0) >= 2 AS has_recent_complaints,
  coalesce(p.sla_breached_tickets_30d, 0) > 0 AS has_sla_violations,
  coalesce(p.open_tickets, 0) > 0 AND coalesce(p.critical_tickets_30d, 0) > 0 AS has_critical_open_tickets,
  p.last_ticket_date,
  CAST(date_diff('day', CAST(p.last_ticket_date AS DATE), DATE '2026-01-15') AS INTEGER) AS days_since_last_ticket
FROM companies c LEFT JOIN cust cu ON cu.company_id = c.company_id LEFT JOIN per p ON p.company_id = c.company_id
ORDER BY c.company_id"""

GET_COMPANY_TICKETS_SUMMARY_SQL = f"""WITH {TICKETS}, {MESSAGES},
per AS (
  SELECT company_id, count(*) AS total_tickets,
    count(*) FILTER (WHERE status = 'OPEN') AS open_tickets,
    count(*) FILTER (WHERE status = 'IN_PROGRESS') AS in_progress_tickets,
    count(*) FILTER (WHERE status = 'RESOLVED') AS resolved_tickets,
    count(*) FILTER (WHERE status = 'CLOSED') AS closed_tickets,
    count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled_tickets,
    count(*) FILTER (WHERE priority = 'CRITICAL') AS critical_priority_tickets,
    count(*) FILTER (WHERE priority = 'HIGH') AS high_priority_tickets,
    count(*) FILTER (WHERE sla_breached) AS sla_breached_tickets,
    count(*) FILTER (WHERE escalated) AS escalated_tickets,
    {_mean2_dec('resolution_time_hours')} AS avg_resolution_time_hours,
    {_mean_int('first_response_time_minutes', 2)} AS avg_first_response_time_minutes,
    {_mean2_dec('csat_score')} AS avg_csat_score,
    {_mean_int('nps_score', 2)} AS avg_nps_score,
    min(created_at) AS first_ticket_date, max(created_at) AS last_ticket_date
  FROM tk GROUP BY company_id),
inter AS (SELECT t.company_id, count(DISTINCT m.interaction_id) AS n FROM msg m JOIN tk t USING (ticket_id)
          GROUP BY t.company_id)
SELECT c.company_id, c.company_name, c.segment AS company_segment, c.company_size,
  coalesce(total_tickets, 0) AS total_tickets, coalesce(open_tickets, 0) AS open_tickets,
  coalesce(in_progress_tickets, 0) AS in_progress_tickets, coalesce(resolved_tickets, 0) AS resolved_tickets,
  coalesce(closed_tickets, 0) AS closed_tickets, coalesce(cancelled_tickets, 0) AS cancelled_tickets,
  coalesce(critical_priority_tickets, 0) AS critical_priority_tickets,
  coalesce(high_priority_tickets, 0) AS high_priority_tickets,
  coalesce(sla_breached_tickets, 0) AS sla_breached_tickets, coalesce(escalated_tickets, 0) AS escalated_tickets,
  avg_resolution_time_hours, avg_first_response_time_minutes, avg_csat_score, avg_nps_score,
  coalesce(i.n, 0) AS total_interactions, first_ticket_date, last_ticket_date
FROM companies c LEFT JOIN per p ON p.company_id = c.company_id LEFT JOIN inter i ON i.company_id = c.company_id
ORDER BY c.company_id"""

GET_CUSTOMER_INFO_SQL = f"""WITH {TICKETS},
cu AS (SELECT DISTINCT * FROM customers),
per AS (
  SELECT customer_id, count(*) AS total_tickets,
    count(*) FILTER (WHERE status = 'OPEN') AS open_tickets,
    count(*) FILTER (WHERE status = 'CLOSED') AS closed_tickets,
    {_mean2_dec('csat_score')} AS avg_csat_score,
    {_mean_int('nps_score', 2)} AS avg_nps_score,
    max(created_at) AS last_ticket_date
  FROM tk GROUP BY customer_id)
SELECT cu.customer_id, cu.customer_name, cu.email, cu.ssn AS person_tax_id, cu.birth_date, cu.phone, cu.role,
  cu.created_at AT TIME ZONE 'UTC' AS customer_created_at, cu.company_id, c.company_name,
  c.segment AS company_segment, c.company_size,
  coalesce(p.total_tickets, 0) AS total_tickets, coalesce(p.open_tickets, 0) AS open_tickets,
  coalesce(p.closed_tickets, 0) AS closed_tickets, p.avg_csat_score, p.avg_nps_score, p.last_ticket_date,
  CAST(date_diff('day', CAST(p.last_ticket_date AS DATE), DATE '2026-01-15') AS INTEGER) AS days_since_last_ticket
FROM cu JOIN companies c ON c.company_id = cu.company_id LEFT JOIN per p ON p.customer_id = cu.customer_id
ORDER BY cu.customer_id"""

GET_AGENT_INFO_SQL = f"""WITH {TICKETS},
per AS (
  SELECT agent_id,
    count(*) FILTER (WHERE status IN ('OPEN', 'IN_PROGRESS')) AS current_open_tickets,
    {_mean2_dec('resolution_time_hours')} AS avg_resolution_time_hours,
    {_mean_int('first_response_time_minutes', 2)} AS avg_first_response_minutes,
    count(*) FILTER (WHERE {W}) AS tickets_last_30d,
    count(*) FILTER (WHERE {W} AND status IN ('RESOLVED', 'CLOSED')) AS resolved_last_30d,
    {_wmean2('csat_score')} AS avg_csat_last_30d,
    count(*) FILTER (WHERE {W} AND sla_breached) AS sla_breached_last_30d
  FROM tk WHERE agent_id IS NOT NULL GROUP BY agent_id)
SELECT a.agent_id, a.agent_name, a.email, a.team, a.specialization, a.hire_date,
  a.created_at AT TIME ZONE 'UTC' AS agent_created_at, a.avg_csat, a.tickets_resolved,
  coalesce(p.current_open_tickets, 0) AS current_open_tickets, p.avg_resolution_time_hours,
  p.avg_first_response_minutes, coalesce(p.tickets_last_30d, 0) AS tickets_last_30d,
  coalesce(p.resolved_last_30d, 0) AS resolved_last_30d, p.avg_csat_last_30d,
  coalesce(p.sla_breached_last_30d, 0) AS sla_breached_last_30d
FROM agents a LEFT JOIN per p ON p.agent_id = a.agent_id ORDER BY a.agent_id"""

GET_TICKET_INTERACTIONS_SQL = f"""WITH {MESSAGES},
tk AS (SELECT DISTINCT ticket_id, subject, status, priority, category, company_id FROM tickets)
SELECT m.ticket_id, t.subject AS ticket_subject, t.status AS ticket_status, t.priority AS ticket_priority,
  t.category AS ticket_category, t.company_id, c.company_name, m.interaction_id, m.interaction_timestamp,
  m.author_type, m.author_id, m.author_name, m.message, m.interaction_type, m.channel, m.attachments
FROM msg m JOIN tk t ON t.ticket_id = m.ticket_id JOIN companies c ON c.company_id = t.company_id
ORDER BY m.ticket_id, m.interaction_timestamp, m.interaction_id"""

ORACLE_SQL = {
    "get_company_info": GET_COMPANY_INFO_SQL,
    "get_company_tickets_summary": GET_COMPANY_TICKETS_SUMMARY_SQL,
    "get_customer_info": GET_CUSTOMER_INFO_SQL,
    "get_agent_info": GET_AGENT_INFO_SQL,
    "get_ticket_interactions": GET_TICKET_INTERACTIONS_SQL,
}

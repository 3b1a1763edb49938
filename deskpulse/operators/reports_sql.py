"""Reference SQL (DuckDB dialect) for reports whose result SQL states exactly.

Each constant is an independent statement of what the report of the same
name returns, over views named as the tables, with as-of 2026-01-15 12:00:00
UTC.  Means are rounded half up with integer arithmetic so no floating-point
error decides a digit.  Tests run these in DuckDB and compare them with the
Spark operators.
"""

from __future__ import annotations


def half_up(num: str, den: str, scale: int, places: int) -> str:
    """SQL for num ÷ (den × scale) rounded half up to ``places`` (num ≥ 0 integer)."""
    k = 10 ** places
    return (f"CASE WHEN ({den}) > 0 THEN ((2 * CAST({num} AS HUGEINT) * {k} + CAST({den} AS HUGEINT) * {scale}) "
            f"// (2 * CAST({den} AS HUGEINT) * {scale})) / {k}.0 END")


def _mean2_dec(c: str, cond: str = "TRUE") -> str:
    """Mean of a 2-decimal column (rows where cond), half up to 2 places."""
    return half_up(f"sum(CASE WHEN {cond} THEN CAST(round({c} * 100) AS BIGINT) END)",
                   f"count(CASE WHEN {cond} THEN {c} END)", 100, 2)


def _mean_int(c: str, places: int) -> str:
    return half_up(f"sum({c})", f"count({c})", 1, places)


def _pct(a: str, b: str) -> str:
    return half_up(f"100 * ({a})", b, 1, 2)


TICKETS = """tk AS (
  SELECT DISTINCT ticket_id, company_id, customer_id, agent_id,
         created_at AT TIME ZONE 'UTC' AS created_at, status, priority, category, subcategory, channel,
         resolution_time_hours, first_response_time_minutes, sla_breached, nps_score, csat_score, sentiment,
         escalated, reopened_count
  FROM tickets)"""

D7 = "TIMESTAMP '2026-01-08 00:00:00'"
D30 = "TIMESTAMP '2025-12-16 00:00:00'"
RESOLVED = "status IN ('RESOLVED', 'CLOSED')"
SEVERITY = ("CASE priority WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 3 "
            "WHEN 'LOW' THEN 4 ELSE 5 END")

SUMMARY_SELECT = f"""count(*) AS total_tickets,
  count(*) FILTER (WHERE status = 'OPEN') AS open_tickets,
  count(*) FILTER (WHERE status = 'IN_PROGRESS') AS in_progress,
  count(*) FILTER (WHERE status = 'CLOSED') AS closed_tickets,
  count(*) FILTER (WHERE priority = 'CRITICAL') AS critical_tickets,
  count(*) FILTER (WHERE priority = 'HIGH') AS high_priority,
  {_mean2_dec('resolution_time_hours', RESOLVED)} AS avg_resolution_hours,
  {_mean_int('first_response_time_minutes', 2)} AS avg_first_response_minutes,
  count(*) FILTER (WHERE sla_breached) AS sla_breaches,
  {_mean2_dec('csat_score')} AS avg_csat,
  {_mean_int('nps_score', 1)} AS avg_nps"""

WEEKLY_SUMMARY_SQL = f"""WITH {TICKETS}
SELECT {SUMMARY_SELECT}
FROM tk WHERE created_at >= {D7}"""

TOP_ISSUES_SQL = f"""WITH {TICKETS}, w AS (SELECT * FROM tk WHERE created_at >= {D7})
SELECT category, subcategory, count(*) AS ticket_count,
  {_pct('count(*)', '(SELECT count(*) FROM w)')} AS percentage,
  {_mean2_dec('resolution_time_hours', RESOLVED)} AS avg_resolution_hours,
  count(*) FILTER (WHERE priority IN ('HIGH', 'CRITICAL')) AS urgent_count,
  {_mean2_dec('csat_score')} AS avg_csat
FROM w GROUP BY category, subcategory
ORDER BY ticket_count DESC, category ASC NULLS LAST, subcategory ASC NULLS LAST
LIMIT 10"""

SLA_COMPLIANCE_SQL = f"""WITH {TICKETS}
SELECT priority, count(*) AS total_tickets,
  count(*) FILTER (WHERE sla_breached) AS sla_breached,
  count(*) FILTER (WHERE NOT sla_breached) AS sla_met,
  {_pct("count(*) FILTER (WHERE NOT sla_breached)", 'count(*)')} AS sla_compliance_pct,
  {_mean2_dec('resolution_time_hours')} AS avg_resolution_hours,
  CAST(min(resolution_time_hours) AS DOUBLE) AS min_resolution_hours,
  CAST(max(resolution_time_hours) AS DOUBLE) AS max_resolution_hours,
  CASE priority WHEN 'CRITICAL' THEN 4 WHEN 'HIGH' THEN 8 WHEN 'MEDIUM' THEN 24 WHEN 'LOW' THEN 48 END
    AS sla_target_hours
FROM tk WHERE {RESOLVED} AND created_at >= {D30}
GROUP BY priority ORDER BY {SEVERITY}, priority"""

RESOLUTION_BY_PRIORITY_SQL = f"""WITH {TICKETS}
SELECT priority, count(*) AS resolved_tickets,
  {_mean2_dec('resolution_time_hours')} AS avg_resolution_hours,
  {_mean_int('first_response_time_minutes', 2)} AS avg_first_response_minutes,
  count(*) FILTER (WHERE sla_breached) AS sla_breaches
FROM tk WHERE {RESOLVED} GROUP BY priority ORDER BY {SEVERITY}, priority"""

AGENT_PERFORMANCE_SQL = f"""WITH {TICKETS}
SELECT agent_id, a.agent_name, a.team, a.specialization,
  count(*) AS tickets_handled,
  count(*) FILTER (WHERE {RESOLVED}) AS tickets_resolved,
  {_pct(f"count(*) FILTER (WHERE {RESOLVED})", 'count(*)')} AS resolution_rate_pct,
  {_mean2_dec('resolution_time_hours')} AS avg_resolution_hours,
  {_mean_int('first_response_time_minutes', 2)} AS avg_first_response_min,
  {_mean2_dec('csat_score')} AS avg_csat,
  {_mean_int('nps_score', 1)} AS avg_nps,
  count(*) FILTER (WHERE sla_breached) AS sla_breaches,
  count(*) FILTER (WHERE escalated) AS escalations
FROM (SELECT agent_id, agent_name, team, specialization FROM agents WHERE status = 'ACTIVE') a
JOIN tk t USING (agent_id)
WHERE t.created_at >= {D30}
GROUP BY agent_id, a.agent_name, a.team, a.specialization
ORDER BY tickets_handled DESC, agent_id"""

SENTIMENT_BY_CATEGORY_SQL = f"""WITH {TICKETS}
SELECT category, count(*) AS total_tickets,
  count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive,
  count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS neutral,
  count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative,
  count(*) FILTER (WHERE sentiment = 'VERY_NEGATIVE') AS very_negative,
  {_mean2_dec('csat_score')} AS avg_csat
FROM tk WHERE created_at >= {D30} GROUP BY category ORDER BY total_tickets DESC, category"""

CSAT_BY_CATEGORY_SQL = f"""WITH {TICKETS}
SELECT category, count(*) AS tickets_with_csat,
  {_mean2_dec('csat_score')} AS avg_csat,
  CAST(min(csat_score) AS DOUBLE) AS min_csat, CAST(max(csat_score) AS DOUBLE) AS max_csat,
  count(*) FILTER (WHERE csat_score >= 4) AS satisfied_count,
  {_pct('count(*) FILTER (WHERE csat_score >= 4)', 'count(*)')} AS satisfaction_rate_pct
FROM tk WHERE csat_score IS NOT NULL AND created_at >= {D30}
GROUP BY category ORDER BY avg_csat DESC, category"""

CHANNEL_PERFORMANCE_SQL = f"""WITH {TICKETS}, w AS (SELECT * FROM tk WHERE created_at >= {D30})
SELECT channel, count(*) AS total_tickets,
  {_pct('count(*)', '(SELECT count(*) FROM w)')} AS percentage,
  {_mean_int('first_response_time_minutes', 2)} AS avg_first_response_min,
  {_mean2_dec('resolution_time_hours')} AS avg_resolution_hours,
  {_mean2_dec('csat_score')} AS avg_csat,
  count(*) FILTER (WHERE {RESOLVED}) AS resolved_count,
  {_pct(f"count(*) FILTER (WHERE {RESOLVED})", 'count(*)')} AS resolution_rate_pct
FROM w GROUP BY channel ORDER BY total_tickets DESC, channel"""

CRITICAL_OPEN_COUNTS_SQL = f"""WITH {TICKETS}
SELECT count(*) AS critical_open, count(*) FILTER (WHERE agent_id IS NULL) AS unassigned
FROM tk WHERE status IN ('OPEN', 'IN_PROGRESS') AND priority = 'CRITICAL'"""

STATUS_PRIORITY_MATRIX_SQL = f"""WITH {TICKETS}
SELECT status, priority, count(*) AS ticket_count FROM tk WHERE created_at >= {D7}
GROUP BY status, priority ORDER BY status, priority"""

CHURN_WATCHLIST_SQL = f"""WITH {TICKETS},
per AS (
  SELECT company_id, count(*) AS n,
    count(*) FILTER (WHERE priority IN ('HIGH', 'CRITICAL')) AS urgent,
    count(*) FILTER (WHERE category = 'COMPLAINT') AS complaints,
    count(*) FILTER (WHERE sla_breached) AS breaches,
    {_mean2_dec('csat_score')} AS avg_csat,
    {_mean_int('nps_score', 1)} AS avg_nps,
    string_agg(DISTINCT category, ', ' ORDER BY category) AS cats,
    max(created_at) AS last_ticket
  FROM tk WHERE created_at >= {D30} GROUP BY company_id)
SELECT c.company_id, c.company_name, c.tax_id, c.segment, c.company_size, c.churn_risk_score,
  c.monthly_transaction_volume, coalesce(p.n, 0) AS total_tickets_30d, coalesce(p.urgent, 0) AS urgent_tickets,
  coalesce(p.complaints, 0) AS complaints, coalesce(p.breaches, 0) AS sla_breaches, p.avg_csat, p.avg_nps,
  p.cats AS issue_categories, p.last_ticket AS last_ticket_date
FROM companies c LEFT JOIN per p ON p.company_id = c.company_id
WHERE c.status = 'ACTIVE' AND c.churn_risk_score > 0.5
  AND (coalesce(p.n, 0) >= 3 OR c.churn_risk_score > 0.7)
ORDER BY c.churn_risk_score DESC, total_tickets_30d DESC, c.company_id"""

CHURN_BY_SEGMENT_SQL = """SELECT segment, count(*) AS total_companies, avg(CAST(churn_risk_score AS DOUBLE)) AS avg_risk,
  count(*) FILTER (WHERE churn_risk_score > 0.7) AS high_risk_count
FROM companies GROUP BY segment ORDER BY avg_risk DESC NULLS LAST, segment"""

RECENT_TICKET_ACTIVITY_SQL = f"""WITH {TICKETS}
SELECT company_id, count(*) AS tickets_last_30_days,
  count(*) FILTER (WHERE status = 'OPEN') AS open_last_30_days,
  count(*) FILTER (WHERE category = 'COMPLAINT') AS complaints_last_30_days,
  avg(CAST(nps_score AS DOUBLE)) AS avg_nps_last_30_days
FROM tk WHERE created_at >= {D30} GROUP BY company_id ORDER BY company_id"""

TABLE_COUNTS_SQL = """SELECT 'companies' AS table_name, count(*) AS record_count FROM companies
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'agents', count(*) FROM agents
UNION ALL SELECT 'tickets', count(*) FROM tickets
UNION ALL SELECT 'ticket_interactions', count(*) FROM ticket_interactions"""

TREND_FEATURE_SQL = f"""WITH {TICKETS}
SELECT company_id,
  count(*) FILTER (WHERE created_at >= {D30}) AS tickets_recent_30,
  count(*) FILTER (WHERE created_at >= TIMESTAMP '2025-11-16 00:00:00' AND created_at < {D30}) AS tickets_previous_30,
  CASE WHEN count(*) FILTER (WHERE created_at >= TIMESTAMP '2025-11-16 00:00:00' AND created_at < {D30}) > 0
    THEN (count(*) FILTER (WHERE created_at >= {D30})
          - count(*) FILTER (WHERE created_at >= TIMESTAMP '2025-11-16 00:00:00' AND created_at < {D30}))::DOUBLE
         / count(*) FILTER (WHERE created_at >= TIMESTAMP '2025-11-16 00:00:00' AND created_at < {D30})
    ELSE 0.0 END AS ticket_volume_trend_pct
FROM tk GROUP BY company_id ORDER BY company_id"""

CUSTOMER_FEATURES_SQL = """SELECT company_id, count(DISTINCT customer_id) AS total_customers,
  count(DISTINCT role) AS distinct_customer_roles
FROM customers GROUP BY company_id ORDER BY company_id"""

DORMANT_COMPANIES_SQL = """WITH last AS (
  SELECT company_id, max(created_at AT TIME ZONE 'UTC') AS last_ticket_date FROM tickets GROUP BY company_id)
SELECT c.company_id, c.company_name, c.status, c.churn_risk_score, l.last_ticket_date,
  CAST(date_diff('day', CAST(l.last_ticket_date AS DATE), DATE '2026-01-15') AS INTEGER) AS days_since_last_ticket
FROM companies c LEFT JOIN last l ON l.company_id = c.company_id
WHERE l.last_ticket_date IS NULL OR l.last_ticket_date < TIMESTAMP '2025-11-16 00:00:00'
ORDER BY days_since_last_ticket DESC NULLS FIRST, c.company_id"""

T30 = "TIMESTAMP '2025-12-16 12:00:00'"

TEAM_PERFORMANCE_SQL = f"""WITH {TICKETS},
a AS (SELECT agent_id, team FROM agents WHERE status = 'ACTIVE'),
j AS (SELECT a.agent_id, a.team, t.* EXCLUDE (agent_id) FROM a LEFT JOIN tk t
        ON t.agent_id = a.agent_id AND t.created_at >= {D30})
SELECT team, count(DISTINCT agent_id) AS agent_count, count(ticket_id) AS total_tickets,
  {_mean2_dec('resolution_time_hours')} AS avg_resolution_hours,
  {_mean2_dec('csat_score')} AS avg_csat,
  count(*) FILTER (WHERE sla_breached) AS sla_breaches,
  {_pct("count(*) FILTER (WHERE NOT sla_breached)", "count(ticket_id)")} AS sla_compliance_pct
FROM j GROUP BY team ORDER BY total_tickets DESC, team"""

TOP_AGENTS_BY_CSAT_SQL = f"""WITH {TICKETS},
g AS (SELECT agent_id, count(*) AS rated_tickets, sum(csat_score) / count(*) AS m,
        {_mean2_dec('csat_score')} AS avg_csat
      FROM tk WHERE csat_score IS NOT NULL AND created_at >= {D30} GROUP BY agent_id HAVING count(*) >= 5)
SELECT a.agent_id, a.agent_name, a.team, g.rated_tickets, g.avg_csat
FROM g JOIN agents a ON a.agent_id = g.agent_id
ORDER BY g.m DESC, g.rated_tickets DESC, a.agent_id LIMIT 10"""

SENTIMENT_TREND_SQL = f"""WITH {TICKETS},
g AS (SELECT date_trunc('week', created_at) AS week, sentiment, count(*) AS ticket_count
      FROM tk WHERE created_at >= TIMESTAMP '2025-10-17 00:00:00' GROUP BY 1, 2)
SELECT week, sentiment, ticket_count,
  {_pct('ticket_count', 'sum(ticket_count) OVER (PARTITION BY week)')} AS percentage
FROM g ORDER BY week, sentiment NULLS LAST"""

VOLUME_TREND_SQL = f"""WITH {TICKETS}
SELECT date_trunc('week', created_at) AS period_start, category, count(*) AS ticket_count
FROM tk WHERE created_at >= TIMESTAMP '2025-11-20 00:00:00' GROUP BY 1, 2 ORDER BY 1, 2"""

NPS_DISTRIBUTION_SQL = f"""WITH {TICKETS},
c AS (SELECT CASE WHEN nps_score BETWEEN 9 AND 10 THEN 'Promoter (9-10)'
                  WHEN nps_score BETWEEN 7 AND 8 THEN 'Passive (7-8)'
                  WHEN nps_score BETWEEN 0 AND 6 THEN 'Detractor (0-6)' END AS nps_category
      FROM tk WHERE nps_score IS NOT NULL AND created_at >= {D30}),
g AS (SELECT nps_category, count(*) AS response_count FROM c WHERE nps_category IS NOT NULL GROUP BY 1)
SELECT nps_category, response_count, {_pct('response_count', 'sum(response_count) OVER ()')} AS percentage
FROM g ORDER BY CASE nps_category WHEN 'Promoter (9-10)' THEN 1 WHEN 'Passive (7-8)' THEN 2 ELSE 3 END"""

NET_PROMOTER_SCORE_SQL = f"""WITH {TICKETS},
r AS (SELECT nps_score FROM tk WHERE nps_score BETWEEN 0 AND 10 AND created_at >= {D30})
SELECT CAST(NULL AS TIMESTAMP) AS period_start, count(*) AS responses,
  count(*) FILTER (WHERE nps_score >= 9) AS promoters,
  count(*) FILTER (WHERE nps_score BETWEEN 7 AND 8) AS passives,
  count(*) FILTER (WHERE nps_score <= 6) AS detractors,
  CASE WHEN count(*) = 0 THEN 0.0
       WHEN count(*) FILTER (WHERE nps_score >= 9) >= count(*) FILTER (WHERE nps_score <= 6)
       THEN {half_up("100 * (count(*) FILTER (WHERE nps_score >= 9) - count(*) FILTER (WHERE nps_score <= 6))", "count(*)", 1, 2)}
       ELSE -({half_up("100 * (count(*) FILTER (WHERE nps_score <= 6) - count(*) FILTER (WHERE nps_score >= 9))", "count(*)", 1, 2)})
  END AS nps
FROM r"""

INTERACTION_EFFORT_SQL = f"""WITH {TICKETS},
n AS (SELECT ticket_id, count(DISTINCT interaction_id) AS k FROM ticket_interactions GROUP BY ticket_id),
j AS (SELECT t.*, n.k FROM tk t LEFT JOIN n ON n.ticket_id = t.ticket_id WHERE t.created_at >= {D30})
SELECT priority, category, count(*) AS ticket_count,
  {half_up("sum(k)", "count(k)", 1, 2)} AS avg_interactions_per_ticket,
  {_mean2_dec('resolution_time_hours')} AS avg_resolution_hours
FROM j GROUP BY priority, category
ORDER BY avg_interactions_per_ticket DESC NULLS LAST, priority, category"""

LONG_CONVERSATIONS_SQL = f"""WITH tk AS (SELECT DISTINCT ticket_id, subject, priority, category, status,
                 created_at AT TIME ZONE 'UTC' AS created_at, company_id FROM tickets),
n AS (SELECT ticket_id, count(DISTINCT interaction_id) AS k FROM ticket_interactions GROUP BY ticket_id)
SELECT t.ticket_id, t.subject, t.priority, t.category, t.status, n.k AS interaction_count, c.company_name, t.created_at
FROM tk t JOIN n ON n.ticket_id = t.ticket_id JOIN companies c ON c.company_id = t.company_id
WHERE t.created_at >= {D30} AND n.k >= 8
ORDER BY interaction_count DESC, {SEVERITY}, t.ticket_id"""

SEGMENT_PATTERNS_SQL = f"""WITH {TICKETS},
w AS (SELECT t.* FROM tk t JOIN companies c USING (company_id) WHERE t.created_at >= {D30}),
per AS (SELECT company_id, count(*) AS n FROM w GROUP BY company_id),
g AS (SELECT c.segment AS group_value, count(*) AS company_count, coalesce(sum(p.n), 0) AS total_tickets,
        sum(p.n * p.n) AS n2, sum(p.n) AS n1
      FROM companies c LEFT JOIN per p USING (company_id) GROUP BY c.segment),
t AS (SELECT c.segment AS group_value, string_agg(DISTINCT w.category, ', ' ORDER BY w.category) AS main_categories,
        {_mean2_dec('w.csat_score')} AS avg_csat,
        count(*) FILTER (WHERE w.category = 'COMPLAINT') AS complaint_count
      FROM w JOIN companies c USING (company_id) GROUP BY c.segment)
SELECT g.group_value, g.company_count, g.total_tickets,
  {half_up("g.total_tickets", "g.company_count", 1, 2)} AS avg_tickets_per_company,
  {half_up("g.n2", "g.n1", 1, 2)} AS ticket_weighted_avg,
  t.main_categories, t.avg_csat, coalesce(t.complaint_count, 0) AS complaint_count
FROM g LEFT JOIN t ON g.group_value IS NOT DISTINCT FROM t.group_value
ORDER BY g.total_tickets DESC, g.group_value NULLS LAST"""

REOPEN_RATES_SQL = f"""WITH {TICKETS}
SELECT category, subcategory, count(*) AS total_tickets, sum(reopened_count) AS total_reopens,
  {_mean_int('reopened_count', 2)} AS avg_reopens,
  count(*) FILTER (WHERE reopened_count > 0) AS tickets_with_reopens,
  {_pct('count(*) FILTER (WHERE reopened_count > 0)', 'count(*)')} AS reopen_rate_pct
FROM tk WHERE created_at >= {D30} GROUP BY category, subcategory
HAVING count(*) FILTER (WHERE reopened_count > 0) > 0
ORDER BY reopen_rate_pct DESC, category NULLS LAST, subcategory NULLS LAST"""

WEEKDAY_PATTERN_SQL = f"""WITH {TICKETS}
SELECT CAST(dayofweek(created_at) + 1 AS INTEGER) AS day_of_week, dayname(created_at) AS day_name,
  count(*) AS ticket_count, {_mean_int('first_response_time_minutes', 2)} AS avg_response_time
FROM tk WHERE created_at >= TIMESTAMP '2025-11-16 00:00:00' GROUP BY 1, 2 ORDER BY 1"""

URGENT_QUEUE_SQL = f"""WITH tk AS (SELECT DISTINCT ticket_id, created_at AT TIME ZONE 'UTC' AS created_at, priority, category,
                 subcategory, subject, status, company_id, customer_id, agent_id FROM tickets),
cu AS (SELECT DISTINCT customer_id, customer_name FROM customers)
SELECT t.ticket_id, t.created_at, t.priority, t.category, t.subcategory, t.subject, c.company_name, c.churn_risk_score,
  cu.customer_name, coalesce(a.agent_name, '⚠️ UNASSIGNED') AS agent_name,
  CAST(trunc((epoch_us(TIMESTAMP '2026-01-15 12:00:00') - epoch_us(t.created_at)) / 3600000000.0) AS BIGINT)
    AS hours_open
FROM tk t JOIN companies c ON c.company_id = t.company_id JOIN cu ON cu.customer_id = t.customer_id
LEFT JOIN agents a ON a.agent_id = t.agent_id
WHERE t.status IN ('OPEN', 'IN_PROGRESS') AND t.priority IN ('CRITICAL', 'HIGH')
ORDER BY CASE t.priority WHEN 'CRITICAL' THEN 1 ELSE 2 END, t.created_at, t.ticket_id"""

SLA_BREACHES_SQL = f"""WITH tk AS (SELECT DISTINCT ticket_id, created_at AT TIME ZONE 'UTC' AS created_at,
                 closed_at AT TIME ZONE 'UTC' AS closed_at, priority, category, subject, resolution_time_hours,
                 sla_breached, company_id, customer_id, agent_id FROM tickets),
cu AS (SELECT DISTINCT customer_id, customer_name FROM customers)
SELECT t.ticket_id, t.created_at, t.closed_at, t.priority, t.category, t.subject, t.resolution_time_hours,
  c.company_name, cu.customer_name, a.agent_name
FROM tk t JOIN companies c ON c.company_id = t.company_id JOIN cu ON cu.customer_id = t.customer_id
LEFT JOIN agents a ON a.agent_id = t.agent_id
WHERE t.sla_breached AND t.created_at >= {D7}
ORDER BY {SEVERITY.replace('priority', 't.priority')}, t.created_at DESC, t.ticket_id"""

RECENT_TICKETS_SQL = """WITH tk AS (SELECT DISTINCT ticket_id, created_at AT TIME ZONE 'UTC' AS created_at, status, priority,
                 category, subject, company_id, customer_id, agent_id FROM tickets),
cu AS (SELECT DISTINCT customer_id, customer_name FROM customers)
SELECT t.ticket_id, t.created_at, t.status, t.priority, t.category, t.subject, c.company_name, cu.customer_name,
  a.agent_name
FROM tk t JOIN companies c ON c.company_id = t.company_id JOIN cu ON cu.customer_id = t.customer_id
LEFT JOIN agents a ON a.agent_id = t.agent_id
ORDER BY t.created_at DESC, t.ticket_id LIMIT 10"""

REPEAT_ISSUES_SQL = f"""WITH {TICKETS},
first_seen AS (SELECT company_id, subcategory, min(created_at) AS f FROM tk
               WHERE subcategory IS NOT NULL GROUP BY 1, 2),
w AS (SELECT t.*, fs.f FROM tk t LEFT JOIN first_seen fs
        ON fs.company_id = t.company_id AND fs.subcategory = t.subcategory
      WHERE t.created_at >= TIMESTAMP '2025-10-17 12:00:00')
SELECT company_id, subcategory, count(*) AS occurrences, {_mean2_dec('resolution_time_hours')} AS avg_resolution_hours,
  count(*) FILTER (WHERE created_at > f) AS repeat_count
FROM w GROUP BY company_id, subcategory HAVING count(*) >= 3
ORDER BY company_id, occurrences DESC, subcategory NULLS LAST"""

RISK_DISTRIBUTION_SQL = f"""WITH b AS (
  SELECT CASE WHEN churn_risk_score > 0.7 THEN 'Critical' WHEN churn_risk_score > 0.5 THEN 'High'
              WHEN churn_risk_score > 0.3 THEN 'Medium' WHEN churn_risk_score IS NOT NULL THEN 'Low' END AS risk_level
  FROM companies),
g AS (SELECT risk_level, count(*) AS company_count FROM b GROUP BY 1)
SELECT risk_level, company_count, {_pct('company_count', 'sum(company_count) OVER ()')} AS percentage
FROM g ORDER BY CASE risk_level WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4
  ELSE 5 END"""

TOP_COMPANIES_BY_VOLUME_SQL = f"""WITH {TICKETS},
per AS (SELECT company_id, count(*) AS n, count(*) FILTER (WHERE status = 'OPEN') AS o,
          avg(CAST(nps_score AS DOUBLE)) AS nps, avg(CAST(csat_score AS DOUBLE)) AS csat FROM tk GROUP BY 1)
SELECT c.company_id, c.company_name, c.segment, c.company_size, coalesce(n, 0) AS total_tickets,
  coalesce(o, 0) AS open_tickets, nps AS avg_nps, csat AS avg_csat, c.churn_risk_score
FROM companies c LEFT JOIN per p ON p.company_id = c.company_id
ORDER BY total_tickets DESC, c.company_id LIMIT 20"""

HIGH_RISK_COMPANIES_SQL = f"""WITH {TICKETS},
per AS (SELECT company_id, count(*) AS n, count(*) FILTER (WHERE category = 'COMPLAINT') AS c,
          count(*) FILTER (WHERE sla_breached) AS b, avg(CAST(nps_score AS DOUBLE)) AS nps FROM tk GROUP BY 1)
SELECT co.company_id, co.company_name, co.segment, co.churn_risk_score, coalesce(n, 0) AS total_tickets,
  coalesce(c, 0) AS complaints, coalesce(b, 0) AS sla_breaches, nps AS avg_nps
FROM companies co LEFT JOIN per p ON p.company_id = co.company_id WHERE co.churn_risk_score > 0.7
ORDER BY co.churn_risk_score DESC, co.company_id"""

COMPANY_SATISFACTION_SQL = f"""WITH {TICKETS}
SELECT company_id, avg(CAST(nps_score AS DOUBLE)) AS avg_nps, CAST(min(nps_score) AS DOUBLE) AS min_nps,
  CAST(max(nps_score) AS DOUBLE) AS max_nps, avg(CAST(csat_score AS DOUBLE)) AS avg_csat,
  CAST(min(csat_score) AS DOUBLE) AS min_csat, CAST(max(csat_score) AS DOUBLE) AS max_csat,
  count(nps_score) AS nps_response_count, count(csat_score) AS csat_response_count
FROM tk GROUP BY company_id ORDER BY company_id"""

RESOLUTION_METRICS_SQL = f"""WITH {TICKETS}
SELECT company_id, count(*) AS total_tickets, count(*) FILTER (WHERE status = 'CLOSED') AS closed_tickets,
  100.0 * count(*) FILTER (WHERE status = 'CLOSED') / count(*) AS resolution_rate,
  avg(CAST(resolution_time_hours AS DOUBLE)) AS avg_resolution_hours,
  avg(CAST(first_response_time_minutes AS DOUBLE)) AS avg_first_response_minutes,
  count(*) FILTER (WHERE sla_breached) AS sla_breaches,
  100.0 * count(*) FILTER (WHERE sla_breached) / count(*) AS sla_breach_rate
FROM tk GROUP BY company_id ORDER BY company_id"""

CHURN_RISK_FLAGS_SQL = f"""WITH {TICKETS},
per AS (SELECT company_id, count(*) AS total_tickets,
          100.0 * count(*) FILTER (WHERE status = 'CLOSED') / count(*) AS resolution_rate,
          100.0 * count(*) FILTER (WHERE sla_breached) / count(*) AS sla_breach_rate,
          avg(CAST(resolution_time_hours AS DOUBLE)) AS avg_resolution_hours,
          avg(CAST(nps_score AS DOUBLE)) AS avg_nps, avg(CAST(csat_score AS DOUBLE)) AS avg_csat
        FROM tk GROUP BY company_id),
rec AS (SELECT company_id, count(*) AS tickets_last_30_days,
          count(*) FILTER (WHERE category = 'COMPLAINT') AS complaints_last_30_days
        FROM tk WHERE created_at >= {D30} GROUP BY company_id)
SELECT c.company_id, c.company_name, c.segment, c.company_size, c.status, c.churn_risk_score,
  CASE WHEN c.churn_risk_score > 0.7 THEN 'Critical' WHEN c.churn_risk_score > 0.5 THEN 'High'
       WHEN c.churn_risk_score > 0.3 THEN 'Medium' ELSE 'Low' END AS risk_level,
  p.total_tickets, p.resolution_rate, p.sla_breach_rate, p.avg_resolution_hours, p.avg_nps, p.avg_csat,
  r.tickets_last_30_days, r.complaints_last_30_days,
  CASE WHEN p.avg_nps < 5 THEN 1 ELSE 0 END AS low_nps_flag,
  CASE WHEN p.avg_csat < 3 THEN 1 ELSE 0 END AS low_csat_flag,
  CASE WHEN p.sla_breach_rate > 20 THEN 1 ELSE 0 END AS high_sla_breach_flag,
  CASE WHEN r.complaints_last_30_days > 5 THEN 1 ELSE 0 END AS high_complaints_flag
FROM companies c LEFT JOIN per p ON p.company_id = c.company_id LEFT JOIN rec r ON r.company_id = c.company_id
ORDER BY c.company_id"""

PORTFOLIO_HEALTH_SQL = f"""WITH {TICKETS},
w AS (SELECT t.* FROM tk t JOIN companies c USING (company_id) WHERE t.created_at >= {T30}),
per AS (SELECT company_id, {_mean2_dec('csat_score')} AS m FROM w GROUP BY company_id)
SELECT (SELECT count(*) FROM companies) AS total_companies,
  (SELECT count(*) FROM companies WHERE churn_risk_score > 0.7) AS at_risk_companies,
  (SELECT count(*) FROM w) AS total_tickets_30d,
  (SELECT count(*) FROM w WHERE priority = 'CRITICAL') AS critical_tickets_30d,
  (SELECT count(*) FROM w WHERE sla_breached) AS total_sla_breaches,
  (SELECT avg(m) FROM per) AS portfolio_avg_csat"""

AT_RISK_ACCOUNTS_SQL = f"""WITH {TICKETS},
per AS (SELECT company_id, count(*) AS n, count(*) FILTER (WHERE priority = 'CRITICAL') AS crit,
          count(*) FILTER (WHERE category = 'COMPLAINT') AS compl, count(*) FILTER (WHERE sla_breached) AS br
        FROM tk WHERE created_at >= {T30} GROUP BY company_id)
SELECT c.company_id, c.company_name, c.churn_risk_score, coalesce(n, 0) AS tickets_last_30d,
  coalesce(crit, 0) AS critical_tickets_30d, coalesce(compl, 0) AS complaints_30d,
  coalesce(br, 0) AS sla_breached_tickets_30d
FROM companies c LEFT JOIN per p ON p.company_id = c.company_id
WHERE c.churn_risk_score > 0.7 AND (coalesce(crit, 0) > 0 OR coalesce(compl, 0) >= 2)
ORDER BY c.churn_risk_score DESC, c.company_id"""

EXPECTED_RESOLUTION_SQL = f"""WITH {TICKETS},
h AS (SELECT subcategory, {_mean2_dec('resolution_time_hours')} AS e, count(*) AS n FROM tk
      WHERE status IN ('RESOLVED', 'CLOSED') AND resolution_time_hours IS NOT NULL AND subcategory IS NOT NULL
      GROUP BY subcategory)
SELECT t.ticket_id, t.subcategory, h.e AS expected_resolution_hours, coalesce(h.n, 0) AS sample_size
FROM tk t LEFT JOIN h ON h.subcategory = t.subcategory
WHERE t.status IN ('OPEN', 'IN_PROGRESS') ORDER BY t.ticket_id"""

EXECUTIVE_SNAPSHOT_SQL = f"""WITH {TICKETS}, w AS (SELECT * FROM tk WHERE created_at >= {D7}),
top AS (SELECT category, count(*) AS n FROM w GROUP BY category ORDER BY n DESC, category LIMIT 1)
SELECT count(*) AS total_tickets, count(*) FILTER (WHERE status = 'OPEN') AS open_tickets,
  count(*) FILTER (WHERE priority = 'CRITICAL') AS critical_tickets,
  {_mean2_dec('resolution_time_hours', RESOLVED)} AS avg_resolution_hours,
  count(*) FILTER (WHERE sla_breached) AS sla_breaches, {_mean2_dec('csat_score')} AS avg_csat,
  (SELECT count(*) FROM companies WHERE status = 'ACTIVE' AND churn_risk_score > 0.7) AS high_risk_companies,
  (SELECT category FROM top) AS top_issue_category, (SELECT n FROM top) AS top_issue_count
FROM w HAVING count(*) > 0"""

# Report name → reference SQL.
ORACLE_SQL = {
    "weekly_summary": WEEKLY_SUMMARY_SQL,
    "top_issues": TOP_ISSUES_SQL,
    "sla_compliance": SLA_COMPLIANCE_SQL,
    "resolution_by_priority": RESOLUTION_BY_PRIORITY_SQL,
    "agent_performance": AGENT_PERFORMANCE_SQL,
    "sentiment_by_category": SENTIMENT_BY_CATEGORY_SQL,
    "csat_by_category": CSAT_BY_CATEGORY_SQL,
    "channel_performance": CHANNEL_PERFORMANCE_SQL,
    "critical_open_counts": CRITICAL_OPEN_COUNTS_SQL,
    "status_priority_matrix": STATUS_PRIORITY_MATRIX_SQL,
    "churn_watchlist": CHURN_WATCHLIST_SQL,
    "churn_by_segment": CHURN_BY_SEGMENT_SQL,
    "recent_ticket_activity": RECENT_TICKET_ACTIVITY_SQL,
    "table_counts": TABLE_COUNTS_SQL,
    "trend_feature": TREND_FEATURE_SQL,
    "customer_features": CUSTOMER_FEATURES_SQL,
    "dormant_companies": DORMANT_COMPANIES_SQL,
    "team_performance": TEAM_PERFORMANCE_SQL,
    "top_agents_by_csat": TOP_AGENTS_BY_CSAT_SQL,
    "sentiment_trend": SENTIMENT_TREND_SQL,
    "volume_trend": VOLUME_TREND_SQL,
    "nps_distribution": NPS_DISTRIBUTION_SQL,
    "net_promoter_score": NET_PROMOTER_SCORE_SQL,
    "interaction_effort": INTERACTION_EFFORT_SQL,
    "long_conversations": LONG_CONVERSATIONS_SQL,
    "segment_patterns": SEGMENT_PATTERNS_SQL,
    "reopen_rates": REOPEN_RATES_SQL,
    "weekday_pattern": WEEKDAY_PATTERN_SQL,
    "urgent_queue": URGENT_QUEUE_SQL,
    "sla_breaches": SLA_BREACHES_SQL,
    "recent_tickets": RECENT_TICKETS_SQL,
    "repeat_issues": REPEAT_ISSUES_SQL,
    "risk_distribution": RISK_DISTRIBUTION_SQL,
    "top_companies_by_volume": TOP_COMPANIES_BY_VOLUME_SQL,
    "high_risk_companies": HIGH_RISK_COMPANIES_SQL,
    "company_satisfaction": COMPANY_SATISFACTION_SQL,
    "resolution_metrics": RESOLUTION_METRICS_SQL,
    "churn_risk_flags": CHURN_RISK_FLAGS_SQL,
    "portfolio_health": PORTFOLIO_HEALTH_SQL,
    "at_risk_accounts": AT_RISK_ACCOUNTS_SQL,
    "expected_resolution": EXPECTED_RESOLUTION_SQL,
    "executive_snapshot": EXECUTIVE_SNAPSHOT_SQL,
}

"""Reference SQL (DuckDB dialect) for the history reports and the monthly snapshots.

Views are named as the tables; as-of 2026-01-15 12:00:00 UTC.
"""

from __future__ import annotations

#: Each ticket once, with times in UTC.
TICKETS = """tk AS (SELECT DISTINCT ON (ticket_id) * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at,
    closed_at AT TIME ZONE 'UTC' AS closed_at) FROM tickets)"""

AGENT_REPLY_TIMES_SQL = """WITH m AS (SELECT DISTINCT ON (interaction_id) ticket_id, interaction_id, interaction_timestamp AT TIME ZONE 'UTC' AS sent_at, author_id,
    author_type = 'AGENT' AS answer FROM ticket_interactions
  WHERE author_type = 'CUSTOMER' OR (author_type = 'AGENT' AND coalesce(interaction_type, '') NOT IN ('INTERNAL_NOTE', 'STATUS_CHANGE'))),
n AS (SELECT *, coalesce(sum(answer::int) OVER (PARTITION BY ticket_id ORDER BY sent_at, interaction_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS number FROM m),
w AS (SELECT min(sent_at) FILTER (WHERE NOT answer) AS asked, max(sent_at) FILTER (WHERE answer) AS answered,
    max(author_id) FILTER (WHERE answer) AS agent_id FROM n GROUP BY ticket_id, number),
r AS (SELECT agent_id, CAST(date_trunc('month', answered) AS DATE) AS month, epoch_us(answered - asked) / 60e6 AS minutes
  FROM w WHERE asked IS NOT NULL AND answered IS NOT NULL AND agent_id IS NOT NULL)
SELECT r.agent_id, r.month, any_value(a.agent_name) AS agent_name, any_value(a.team) AS team, count(*) AS replies,
  quantile_cont(minutes, 0.5) AS median_wait_minutes, quantile_cont(minutes, 0.9) AS p90_wait_minutes
FROM r LEFT JOIN agents a ON a.agent_id = r.agent_id GROUP BY r.agent_id, r.month"""

BACKLOG_HISTORY_SQL = f"""WITH {TICKETS},
k AS (SELECT priority, created_at, CASE WHEN status IN ('RESOLVED', 'CLOSED', 'CANCELLED') THEN closed_at END AS ended FROM tk
  WHERE coalesce(status NOT IN ('RESOLVED', 'CLOSED', 'CANCELLED'), TRUE) OR closed_at >= created_at),
d AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-01-14', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT d.day, k.priority, count(*) FILTER (WHERE CAST(created_at AS DATE) = d.day) AS opened,
  count(*) FILTER (WHERE CAST(ended AS DATE) = d.day) AS finished,
  count(*) FILTER (WHERE created_at < d.day + INTERVAL 1 DAY AND (ended IS NULL OR ended >= d.day + INTERVAL 1 DAY)) AS backlog
FROM d CROSS JOIN k GROUP BY d.day, k.priority"""

EXPLAIN_NPS_CHANGE_SQL = f"""WITH {TICKETS},
r AS (SELECT tk.*, c.segment, tk.created_at >= TIMESTAMP '2025-12-16' AS now,
    CASE WHEN nps_score >= 9 THEN 1 WHEN nps_score <= 6 THEN -1 ELSE 0 END AS net
  FROM tk LEFT JOIN companies c ON c.company_id = tk.company_id
  WHERE tk.created_at >= TIMESTAMP '2025-11-16' AND nps_score BETWEEN 0 AND 10),
l AS (SELECT 'category' AS dimension, category AS value, now, net FROM r UNION ALL SELECT 'subcategory', subcategory, now, net FROM r
  UNION ALL SELECT 'priority', priority, now, net FROM r UNION ALL SELECT 'channel', channel, now, net FROM r
  UNION ALL SELECT 'segment', segment, now, net FROM r),
g AS (SELECT dimension, value, count(*) FILTER (WHERE now) AS cn, count(*) FILTER (WHERE NOT now) AS pn,
    coalesce(sum(net) FILTER (WHERE now), 0) AS c, coalesce(sum(net) FILTER (WHERE NOT now), 0) AS p FROM l GROUP BY dimension, value)
SELECT dimension, value, cn AS current_responses, pn AS previous_responses,
  CASE WHEN cn > 0 THEN 100.0 * c / cn END AS current_nps, CASE WHEN pn > 0 THEN 100.0 * p / pn END AS previous_nps,
  coalesce(100.0 * c / nullif((SELECT count(*) FROM r WHERE now), 0), 0)
    - coalesce(100.0 * p / nullif((SELECT count(*) FROM r WHERE NOT now), 0), 0) AS contribution FROM g"""

COMPANY_HEALTH_TREND_SQL = f"""WITH {TICKETS},
w AS (SELECT unnest(generate_series(TIMESTAMP '2025-10-13', TIMESTAMP '2026-01-05', INTERVAL 7 DAY)) AS week),
q AS (SELECT tk.*, date_trunc('week', created_at) AS week FROM tk
  WHERE created_at >= TIMESTAMP '2025-10-13' AND created_at < TIMESTAMP '2026-01-12'),
g AS (SELECT c.company_id, w.week, c.company_name, count(q.ticket_id) AS ticket_count, avg(q.csat_score) AS avg_csat,
    avg(q.nps_score) AS avg_nps, count(*) FILTER (WHERE q.sla_breached) AS sla_breaches
  FROM companies c CROSS JOIN w LEFT JOIN q ON q.company_id = c.company_id AND q.week = w.week
  WHERE c.company_id IN (SELECT company_id FROM q) GROUP BY c.company_id, w.week, c.company_name),
r AS (SELECT *, CASE WHEN ticket_count > 0 THEN 100.0 * sla_breaches / ticket_count END AS breach_rate_pct FROM g)
SELECT *, ticket_count - lag(ticket_count) OVER o AS ticket_change, avg_csat - lag(avg_csat) OVER o AS csat_change,
  breach_rate_pct - lag(breach_rate_pct) OVER o AS breach_rate_change
FROM r WINDOW o AS (PARTITION BY company_id ORDER BY week)"""

BACKFILL_FEATURE_SNAPSHOTS_SQL = f"""WITH {TICKETS}, cu AS (SELECT DISTINCT customer_id, company_id, created_at AT TIME ZONE 'UTC' AS created_at FROM customers),
co AS (SELECT company_id, created_at AT TIME ZONE 'UTC' AS created_at FROM companies),
s AS (SELECT unnest(generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)) AS s),
g AS (SELECT s.s, c.company_id, count(tk.ticket_id) AS total_tickets,
    count(*) FILTER (WHERE tk.created_at >= s.s - INTERVAL 30 DAY) AS tickets_last_30_days,
    count(*) FILTER (WHERE tk.created_at >= s.s - INTERVAL 90 DAY) AS tickets_last_90_days,
    count(*) FILTER (WHERE category = 'COMPLAINT') AS tickets_complaint,
    CAST(date_diff('day', CAST(max(tk.created_at) AS DATE), CAST(s.s AS DATE)) AS INT) AS days_since_last_ticket,
    count(*) FILTER (WHERE closed_at < s.s) AS tickets_closed, count(*) FILTER (WHERE closed_at < s.s AND sla_breached) AS tickets_sla_breached,
    avg(csat_score) FILTER (WHERE closed_at < s.s) AS avg_csat_score, avg(nps_score) FILTER (WHERE closed_at < s.s) AS avg_nps_score
  FROM s JOIN co c ON c.created_at IS NULL OR c.created_at < s.s
  LEFT JOIN tk ON tk.company_id = c.company_id AND tk.created_at < s.s GROUP BY s.s, c.company_id)
SELECT CAST(g.s AS DATE) AS snapshot_date, g.* EXCLUDE (s), (SELECT count(*) FROM cu WHERE cu.company_id = g.company_id
  AND (cu.created_at IS NULL OR cu.created_at < g.s)) AS total_customers FROM g"""

DETECT_INCIDENTS_SQL = f"""WITH {TICKETS},
q AS (SELECT category, subcategory, company_id, date_trunc('hour', created_at) AS hour FROM tk WHERE subcategory IS NOT NULL),
h AS (SELECT category, subcategory, hour, count(*) AS tickets, count(DISTINCT company_id) AS companies FROM q GROUP BY ALL),
e AS (SELECT h.*, (SELECT count(*) FROM q WHERE q.category = h.category AND q.subcategory = h.subcategory
    AND q.hour < h.hour AND q.hour >= h.hour - INTERVAL 672 HOUR) AS earlier FROM h WHERE companies >= 3),
b AS (SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY category, subcategory ORDER BY hour) AS run FROM e
  WHERE tickets * 672 > 3 * earlier AND hour >= (SELECT date_trunc('hour', min(created_at)) + INTERVAL 672 HOUR FROM tk)),
i AS (SELECT category, subcategory, min(hour) AS started_at, max(hour) + INTERVAL 1 HOUR AS ended_at,
    max(tickets) AS peak_tickets, min_by(earlier, hour) / 672 AS baseline FROM b GROUP BY category, subcategory, run)
SELECT i.category, i.subcategory, started_at, ended_at, count(*) AS tickets, count(DISTINCT company_id) AS companies,
  any_value(peak_tickets) AS peak_tickets, any_value(baseline) AS baseline
FROM i JOIN q ON q.category = i.category AND q.subcategory = i.subcategory AND q.hour >= started_at AND q.hour < ended_at
GROUP BY i.category, i.subcategory, started_at, ended_at"""

ORACLE_SQL = {
    "detect_incidents": DETECT_INCIDENTS_SQL,
    "agent_reply_times": AGENT_REPLY_TIMES_SQL,
    "backlog_history": BACKLOG_HISTORY_SQL,
    "explain_nps_change": EXPLAIN_NPS_CHANGE_SQL,
    "company_health_trend": COMPANY_HEALTH_TREND_SQL,
    "backfill_feature_snapshots": BACKFILL_FEATURE_SNAPSHOTS_SQL,
}

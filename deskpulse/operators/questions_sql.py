"""Reference SQL (DuckDB dialect) for the analyst questions, the quality
checks, the next-best-action lookups and the text tables.

Views are named as the tables; as-of 2026-01-15 12:00:00 UTC.
"""

from __future__ import annotations

from deskpulse.operators.entities_sql import GET_COMPANY_TICKETS_SUMMARY_SQL, MESSAGES, T30
from deskpulse.operators.reports_sql import D7, D30, SUMMARY_SELECT, TICKETS, _mean2_dec, half_up

WORKLOAD_BALANCE_SQL = f"""WITH {TICKETS},
load AS (SELECT agent_id, count(*) AS n FROM tk WHERE status IN ('OPEN', 'IN_PROGRESS') GROUP BY agent_id),
a AS (SELECT g.agent_id, g.agent_name, g.team, g.specialization, coalesce(l.n, 0) AS active_tickets
      FROM agents g LEFT JOIN load l ON l.agent_id = g.agent_id WHERE g.status = 'ACTIVE')
SELECT agent_id, agent_name, team, specialization, active_tickets,
  avg(CAST(active_tickets AS DOUBLE)) OVER (PARTITION BY team) AS team_mean,
  avg(CAST(active_tickets AS DOUBLE)) OVER (PARTITION BY specialization) AS specialization_mean,
  CASE WHEN avg(active_tickets) OVER (PARTITION BY team) <> 0
       THEN active_tickets / avg(CAST(active_tickets AS DOUBLE)) OVER (PARTITION BY team) END AS load_vs_team
FROM a ORDER BY agent_id"""

TRAINING_GAPS_SQL = f"""WITH {TICKETS}, r AS (SELECT * FROM tk WHERE csat_score IS NOT NULL),
cat AS (SELECT category, avg(CAST(csat_score AS DOUBLE)) AS category_avg_csat FROM r GROUP BY category),
pair AS (SELECT agent_id, category, count(*) AS rated_tickets, avg(CAST(csat_score AS DOUBLE)) AS agent_avg_csat
         FROM r WHERE agent_id IS NOT NULL GROUP BY agent_id, category)
SELECT p.agent_id, a.agent_name, a.team, p.category, p.rated_tickets, p.agent_avg_csat, c.category_avg_csat,
  c.category_avg_csat - p.agent_avg_csat AS gap
FROM pair p JOIN agents a ON a.agent_id = p.agent_id JOIN cat c ON c.category = p.category
WHERE p.rated_tickets >= 5 AND p.agent_avg_csat < c.category_avg_csat
ORDER BY gap DESC, p.agent_id, p.category"""

SCREEN_COMPANIES_SQL = f"""WITH {TICKETS},
per AS (SELECT company_id, count(*) FILTER (WHERE status = 'OPEN') AS o,
          count(*) FILTER (WHERE created_at >= {T30}) AS r FROM tk GROUP BY company_id)
SELECT c.company_id, c.company_name, c.segment, c.company_size, c.status, c.monthly_transaction_volume,
  c.churn_risk_score, coalesce(p.o, 0) AS open_tickets, coalesce(p.r, 0) AS tickets_last_30d
FROM companies c LEFT JOIN per p ON p.company_id = c.company_id WHERE coalesce(p.o, 0) > 0
ORDER BY c.monthly_transaction_volume DESC NULLS LAST, c.company_id LIMIT 20"""

TICKET_BREAKDOWN_SQL = f"""WITH {TICKETS}
SELECT c.segment, t.category, {SUMMARY_SELECT}
FROM tk t LEFT JOIN (SELECT company_id, segment FROM companies) c ON c.company_id = t.company_id
WHERE t.created_at >= {D30} GROUP BY c.segment, t.category
ORDER BY c.segment NULLS LAST, t.category NULLS LAST"""

COHORT_PATTERNS_SQL = f"""WITH {TICKETS},
b AS (SELECT priority, category, channel, coalesce(escalated, false) AS c FROM tk),
long AS (SELECT 'priority' AS dimension, priority AS value, c FROM b
         UNION ALL SELECT 'category', category, c FROM b UNION ALL SELECT 'channel', channel, c FROM b),
o AS (SELECT count(*) FILTER (WHERE c) / count(*) AS overall FROM b)
SELECT dimension, value, count(*) AS tickets, count(*) FILTER (WHERE c) AS cohort_tickets,
  count(*) FILTER (WHERE c) / count(*) AS rate,
  CASE WHEN (SELECT overall FROM o) > 0 THEN (count(*) FILTER (WHERE c) / count(*)) / (SELECT overall FROM o) END
    AS lift
FROM long GROUP BY dimension, value
ORDER BY CASE dimension WHEN 'priority' THEN 1 WHEN 'category' THEN 2 ELSE 3 END, value NULLS LAST"""

DETRACTORS_SQL = f"""WITH {TICKETS}, d AS (SELECT * FROM tk WHERE nps_score BETWEEN 0 AND 6 AND created_at >= {D30}),
cu AS (SELECT DISTINCT customer_id, customer_name FROM customers)
SELECT d.customer_id, cu.customer_name, arg_max(d.company_id, (d.created_at, d.ticket_id)) AS company_id,
  count(*) AS detractor_tickets, min(d.nps_score) AS min_nps,
  coalesce(list_sort(list_distinct(list(d.subcategory) FILTER (WHERE d.subcategory IS NOT NULL))), [])
    AS subcategories
FROM d LEFT JOIN cu ON cu.customer_id = d.customer_id GROUP BY d.customer_id, cu.customer_name
ORDER BY detractor_tickets DESC, d.customer_id"""

EMERGING_ISSUES_SQL = f"""WITH {TICKETS},
weeks AS (SELECT x, TIMESTAMP '2025-11-10 00:00:00' + (x - 1) * INTERVAL 7 DAY AS ws FROM range(1, 10) r(x)),
subs AS (SELECT DISTINCT subcategory FROM tk WHERE subcategory IS NOT NULL
         AND created_at >= TIMESTAMP '2025-11-10 00:00:00' AND created_at < TIMESTAMP '2026-01-12 00:00:00'),
grid AS (SELECT s.subcategory, w.x,
           (SELECT count(*) FROM tk t WHERE t.subcategory = s.subcategory AND t.created_at >= w.ws
              AND t.created_at < w.ws + INTERVAL 7 DAY) AS c
         FROM subs s CROSS JOIN weeks w)
SELECT subcategory, CAST(sum(c) FILTER (WHERE x = 9) AS BIGINT) AS this_week,
  avg(CAST(c AS DOUBLE)) FILTER (WHERE x <= 8) AS prior_mean,
  CASE WHEN avg(c) FILTER (WHERE x <= 8) > 0 THEN sum(c) FILTER (WHERE x = 9) / avg(CAST(c AS DOUBLE)) FILTER (WHERE x <= 8) END
    AS ratio,
  regr_slope(c, x) AS slope, regr_intercept(c, x) AS intercept,
  regr_intercept(c, x) + 10 * regr_slope(c, x) AS forecast_next
FROM grid GROUP BY subcategory ORDER BY ratio DESC NULLS LAST, subcategory"""

VALIDATE_SUPPORT_DATA_SQL = """WITH checks AS (
  SELECT 1 AS o, 'orphan_customer_company' AS check_name, (SELECT count(DISTINCT company_id) FROM customers
    WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM companies)) AS failed_count
  UNION ALL SELECT 2, 'orphan_ticket_company', (SELECT count(DISTINCT company_id) FROM tickets
    WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM companies))
  UNION ALL SELECT 3, 'orphan_ticket_customer', (SELECT count(DISTINCT customer_id) FROM tickets
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers))
  UNION ALL SELECT 4, 'orphan_ticket_agent', (SELECT count(DISTINCT agent_id) FROM tickets
    WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT agent_id FROM agents))
  UNION ALL SELECT 5, 'orphan_interaction_ticket', (SELECT count(DISTINCT ticket_id) FROM ticket_interactions
    WHERE ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT ticket_id FROM tickets))
  UNION ALL SELECT 6, 'dup_company_id', (SELECT count(*) FROM (SELECT company_id FROM companies GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 7, 'dup_customer_id', (SELECT count(*) FROM (SELECT customer_id FROM customers GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 8, 'dup_agent_id', (SELECT count(*) FROM (SELECT agent_id FROM agents GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 9, 'dup_ticket_id', (SELECT count(*) FROM (SELECT ticket_id FROM tickets GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 10, 'dup_interaction_id', (SELECT count(*) FROM (SELECT interaction_id FROM ticket_interactions
    GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 11, 'missing_company_id', (SELECT count(DISTINCT ticket_id) FROM tickets
    WHERE company_id IS NULL OR trim(company_id) = '')
  UNION ALL SELECT 12, 'missing_created_at', (SELECT count(DISTINCT ticket_id) FROM tickets WHERE created_at IS NULL)
  UNION ALL SELECT 13, 'missing_subject', (SELECT count(DISTINCT ticket_id) FROM tickets
    WHERE subject IS NULL OR regexp_matches(subject, '^\\s*$'))
  UNION ALL SELECT 14, 'missing_description', (SELECT count(DISTINCT ticket_id) FROM tickets
    WHERE description IS NULL OR regexp_matches(description, '^\\s*$'))
  UNION ALL SELECT 15, 'closed_before_created', (SELECT count(DISTINCT ticket_id) FROM tickets WHERE closed_at < created_at))
SELECT check_name, failed_count, failed_count = 0 AS passed FROM (
  SELECT o, check_name, failed_count FROM checks
  UNION ALL SELECT 16, 'all_checks', (SELECT count(*) FROM checks WHERE failed_count > 0))
ORDER BY o"""

DATASET_PROFILE_SQL = f"""WITH {TICKETS}
SELECT count(*) AS tickets, count(*) FILTER (WHERE status IN ('RESOLVED', 'CLOSED')) AS resolved_tickets,
  CAST(sum(resolution_time_hours) FILTER (WHERE status IN ('RESOLVED', 'CLOSED')) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE status IN ('RESOLVED', 'CLOSED')), 0) AS avg_resolution_hours,
  avg(CAST(csat_score AS DOUBLE)) AS avg_csat, avg(CAST(nps_score AS DOUBLE)) AS avg_nps,
  100.0 * count(*) FILTER (WHERE sla_breached) / nullif(count(*), 0) AS breach_rate_pct,
  (SELECT count(*) FROM companies) AS companies,
  (SELECT count(*) FROM companies WHERE churn_risk_score > 0.6) AS risky_companies,
  count(*) FILTER (WHERE agent_id IS NOT NULL) AS assigned_tickets,
  count(*) FILTER (WHERE agent_id IS NULL) AS unassigned_tickets,
  (SELECT count(DISTINCT interaction_id) FROM ticket_interactions WHERE ticket_id IN (SELECT ticket_id FROM tk))
    AS messages,
  (SELECT count(DISTINCT interaction_id) FROM ticket_interactions WHERE ticket_id IN (SELECT ticket_id FROM tk))
    / nullif(count(*), 0) AS messages_per_ticket
FROM tk"""

TICKET_CONVERSATIONS_SQL = f"""WITH {MESSAGES},
tk AS (SELECT DISTINCT ticket_id, subject, category, priority, status, company_id, customer_id,
         created_at AT TIME ZONE 'UTC' AS created_at FROM tickets)
SELECT t.ticket_id, t.subject, t.category, t.priority, t.status, t.company_id, t.customer_id,
  string_agg(m.message, chr(10) ORDER BY m.interaction_timestamp, m.interaction_id) AS full_conversation,
  count(*) AS interaction_count
FROM tk t JOIN msg m ON m.ticket_id = t.ticket_id WHERE t.created_at >= {D7}
GROUP BY t.ticket_id, t.subject, t.category, t.priority, t.status, t.company_id, t.customer_id
ORDER BY t.ticket_id"""

TICKET_TEXT_SQL = f"""WITH {MESSAGES},
tk AS (SELECT DISTINCT ticket_id, subject FROM tickets),
j AS (SELECT ticket_id, string_agg(regexp_replace(message, '^\\s+|\\s+$', '', 'g'), ' '
                                   ORDER BY interaction_timestamp, interaction_id) AS all_messages
      FROM msg GROUP BY ticket_id)
SELECT t.ticket_id, t.subject, j.all_messages, coalesce(t.subject, '') || ' ' || coalesce(j.all_messages, '') AS full_text
FROM tk t LEFT JOIN j ON j.ticket_id = t.ticket_id ORDER BY t.ticket_id"""

GET_COMPANY_ID_BY_NAME_SQL = """SELECT company_id, company_name, segment, company_size, status, churn_risk_score
FROM companies WHERE lower(company_name) LIKE '%' || lower('market') || '%' ORDER BY company_name, company_id"""

SIMILAR_TICKETS_SQL = f"""WITH {TICKETS}, {MESSAGES},
target AS (SELECT * FROM tk WHERE ticket_id = 'TKT000000000002' AND subcategory IS NOT NULL),
c AS (SELECT t.* FROM tk t JOIN target g ON g.category = t.category AND g.subcategory = t.subcategory
      WHERE t.status IN ('RESOLVED', 'CLOSED') AND t.csat_score >= 4 AND t.ticket_id <> g.ticket_id
      ORDER BY t.csat_score DESC, t.resolution_time_hours ASC NULLS LAST, t.ticket_id LIMIT 5),
ans AS (SELECT ticket_id, arg_max(message, (interaction_timestamp, interaction_id)) AS m FROM msg
        WHERE author_type = 'AGENT' GROUP BY ticket_id),
subj AS (SELECT DISTINCT ticket_id, subject FROM tickets)
SELECT CAST(row_number() OVER (ORDER BY c.csat_score DESC, c.resolution_time_hours ASC NULLS LAST, c.ticket_id) AS INTEGER)
    AS rank, c.ticket_id AS similar_ticket_id, s.subject, c.csat_score, c.resolution_time_hours, a.agent_name,
  ans.m AS latest_agent_message
FROM c JOIN subj s ON s.ticket_id = c.ticket_id LEFT JOIN agents a ON a.agent_id = c.agent_id
LEFT JOIN ans ON ans.ticket_id = c.ticket_id ORDER BY rank"""

PROVEN_SOLUTIONS_SQL = f"""WITH {TICKETS}, {MESSAGES},
r AS (SELECT *, row_number() OVER (PARTITION BY company_id, subcategory ORDER BY created_at DESC, ticket_id) AS k
      FROM tk WHERE status IN ('RESOLVED', 'CLOSED') AND csat_score >= 4 AND subcategory IS NOT NULL),
ans AS (SELECT ticket_id, arg_max(message, (interaction_timestamp, interaction_id)) AS m FROM msg
        WHERE author_type = 'AGENT' GROUP BY ticket_id)
SELECT r.company_id, r.subcategory, CAST(r.k AS INTEGER) AS rank, r.ticket_id, r.created_at, r.csat_score,
  r.resolution_time_hours, ans.m AS solution_summary
FROM r LEFT JOIN ans ON ans.ticket_id = r.ticket_id WHERE r.k <= 5
ORDER BY r.company_id, r.subcategory, rank"""

BEST_AGENTS_SQL = f"""WITH {TICKETS},
per AS (SELECT agent_id, count(*) FILTER (WHERE created_at >= {T30} AND status IN ('RESOLVED', 'CLOSED')) AS res,
          {_mean2_dec('csat_score', f"created_at >= {T30}")} AS c30
        FROM tk WHERE agent_id IS NOT NULL GROUP BY agent_id),
a AS (SELECT g.*, coalesce(p.res, 0) AS resolved_last_30d, p.c30 AS avg_csat_last_30d,
        avg(CAST(coalesce(p.res, 0) AS DOUBLE)) OVER (PARTITION BY g.team) AS team_avg_resolved
      FROM agents g LEFT JOIN per p ON p.agent_id = g.agent_id)
SELECT agent_id, agent_name, team, specialization, avg_csat, resolved_last_30d, avg_csat_last_30d, team_avg_resolved,
  coalesce(avg_csat_last_30d >= 4 AND resolved_last_30d >= team_avg_resolved, false) AS effective
FROM a WHERE specialization IS NOT NULL AND avg_csat >= 4 AND resolved_last_30d > 5
ORDER BY avg_csat_last_30d DESC NULLS LAST, resolved_last_30d DESC, agent_id"""

FEATURE_DRIFT_SQL = f"""WITH {TICKETS},
cur AS (SELECT company_id,
          count(*) FILTER (WHERE created_at >= {D30}) AS f1,
          count(*) FILTER (WHERE created_at >= {D30} AND status = 'OPEN') AS f2,
          count(*) FILTER (WHERE created_at >= {D30} AND sla_breached) AS f3,
          count(*) FILTER (WHERE created_at >= {D30} AND category = 'COMPLAINT') AS f4
        FROM tk GROUP BY company_id),
bw AS (SELECT * FROM tk WHERE created_at < TIMESTAMP '2025-12-15 00:00:00'),
base AS (SELECT company_id,
          count(*) FILTER (WHERE created_at >= TIMESTAMP '2025-11-15 00:00:00') AS f1,
          count(*) FILTER (WHERE created_at >= TIMESTAMP '2025-11-15 00:00:00' AND status = 'OPEN') AS f2,
          count(*) FILTER (WHERE created_at >= TIMESTAMP '2025-11-15 00:00:00' AND sla_breached) AS f3,
          count(*) FILTER (WHERE created_at >= TIMESTAMP '2025-11-15 00:00:00' AND category = 'COMPLAINT') AS f4
        FROM bw GROUP BY company_id),
s AS (
  SELECT 1 AS o, 'tickets_last_30_days' AS feature, (SELECT avg(f1) FROM cur) AS cm, (SELECT avg(f1) FROM base) AS bm,
    (SELECT stddev_samp(f1) FROM base) AS bs
  UNION ALL SELECT 2, 'tickets_open_last_30_days', (SELECT avg(f2) FROM cur), (SELECT avg(f2) FROM base),
    (SELECT stddev_samp(f2) FROM base)
  UNION ALL SELECT 3, 'tickets_sla_breached_last_30_days', (SELECT avg(f3) FROM cur), (SELECT avg(f3) FROM base),
    (SELECT stddev_samp(f3) FROM base)
  UNION ALL SELECT 4, 'tickets_complaint_last_30_days', (SELECT avg(f4) FROM cur), (SELECT avg(f4) FROM base),
    (SELECT stddev_samp(f4) FROM base))
SELECT feature, cm AS current_mean, bm AS baseline_mean, bs AS baseline_stddev,
  CASE WHEN bs > 0 THEN abs(cm - bm) / bs END AS drift, coalesce(abs(cm - bm) / nullif(bs, 0) > 0.15, false) AS drifted
FROM s ORDER BY o"""

NULL_REPORT_SQL = """WITH c AS (UNPIVOT (SELECT
    count(*) FILTER (WHERE ticket_id IS NULL) AS ticket_id, count(*) FILTER (WHERE company_id IS NULL) AS company_id,
    count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE agent_id IS NULL) AS agent_id,
    count(*) FILTER (WHERE created_at IS NULL) AS created_at, count(*) FILTER (WHERE updated_at IS NULL) AS updated_at,
    count(*) FILTER (WHERE closed_at IS NULL) AS closed_at, count(*) FILTER (WHERE status IS NULL) AS status,
    count(*) FILTER (WHERE priority IS NULL) AS priority, count(*) FILTER (WHERE category IS NULL) AS category,
    count(*) FILTER (WHERE subcategory IS NULL) AS subcategory, count(*) FILTER (WHERE channel IS NULL) AS channel,
    count(*) FILTER (WHERE subject IS NULL) AS subject, count(*) FILTER (WHERE description IS NULL) AS description,
    count(*) FILTER (WHERE tags IS NULL) AS tags,
    count(*) FILTER (WHERE resolution_time_hours IS NULL) AS resolution_time_hours,
    count(*) FILTER (WHERE first_response_time_minutes IS NULL) AS first_response_time_minutes,
    count(*) FILTER (WHERE sla_breached IS NULL) AS sla_breached, count(*) FILTER (WHERE nps_score IS NULL) AS nps_score,
    count(*) FILTER (WHERE csat_score IS NULL) AS csat_score, count(*) FILTER (WHERE sentiment IS NULL) AS sentiment,
    count(*) FILTER (WHERE escalated IS NULL) AS escalated,
    count(*) FILTER (WHERE reopened_count IS NULL) AS reopened_count,
    count(*) FILTER (WHERE related_ticket_ids IS NULL) AS related_ticket_ids
  FROM tickets) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT column_name, null_count, """ + half_up("100 * null_count", "(SELECT count(*) FROM tickets)", 1, 2) + """ AS null_pct
FROM c WHERE null_count > 0 ORDER BY null_count DESC, column_name LIMIT 10"""

REOPENED_TICKETS_SQL = f"""WITH tk AS (SELECT DISTINCT ticket_id, subject, category, subcategory, reopened_count,
                 agent_id, company_id, created_at AT TIME ZONE 'UTC' AS created_at, status FROM tickets)
SELECT t.ticket_id, t.subject, t.category, t.subcategory, t.reopened_count, a.agent_name, c.company_name,
  t.created_at, t.status
FROM tk t JOIN companies c ON c.company_id = t.company_id LEFT JOIN agents a ON a.agent_id = t.agent_id
WHERE t.reopened_count >= 1 AND t.created_at >= {D30}
ORDER BY t.reopened_count DESC, t.created_at DESC, t.ticket_id"""

VALUE_DISTRIBUTION_SQL = """WITH tk AS (SELECT DISTINCT ticket_id, status, priority, category, channel, sentiment FROM tickets),
msg AS (SELECT DISTINCT interaction_id, author_type FROM ticket_interactions),
long AS (
  SELECT 'tickets' AS table_name, 'status' AS column_name, status AS value FROM tk
  UNION ALL SELECT 'tickets', 'priority', priority FROM tk
  UNION ALL SELECT 'tickets', 'category', category FROM tk
  UNION ALL SELECT 'tickets', 'channel', channel FROM tk
  UNION ALL SELECT 'tickets', 'sentiment', sentiment FROM tk
  UNION ALL SELECT 'companies', 'segment', segment FROM companies
  UNION ALL SELECT 'companies', 'status', status FROM companies
  UNION ALL SELECT 'agents', 'team', team FROM agents
  UNION ALL SELECT 'ticket_interactions', 'author_type', author_type FROM msg),
g AS (SELECT table_name, column_name, value, count(*) AS row_count FROM long GROUP BY 1, 2, 3)
SELECT table_name, column_name, value, row_count,
  """ + half_up("100 * row_count", "sum(row_count) OVER (PARTITION BY table_name, column_name)", 1, 2) + """ AS percentage
FROM g ORDER BY table_name, column_name, row_count DESC, value NULLS LAST"""

COMPANY_OVERVIEW_BY_NAME_SQL = f"""SELECT * FROM ({GET_COMPANY_TICKETS_SUMMARY_SQL}) s
WHERE s.company_id = (SELECT company_id FROM companies WHERE lower(company_name) LIKE '%' || lower('market') || '%'
                      ORDER BY company_name, company_id LIMIT 1)"""

RECOMMEND_FOR_QUEUE_SQL = f"""WITH {TICKETS}, {MESSAGES},
src AS (SELECT ticket_id AS source_ticket_id, category, subcategory FROM tk
        WHERE status = 'OPEN' AND priority IN ('HIGH', 'CRITICAL') AND subcategory IS NOT NULL),
cand AS (SELECT *, row_number() OVER (PARTITION BY category, subcategory
                  ORDER BY csat_score DESC, resolution_time_hours ASC NULLS LAST, ticket_id) AS k
         FROM tk WHERE status IN ('RESOLVED', 'CLOSED') AND csat_score >= 4 AND subcategory IS NOT NULL),
ans AS (SELECT ticket_id, arg_max(message, (interaction_timestamp, interaction_id)) AS m FROM msg
        WHERE author_type = 'AGENT' GROUP BY ticket_id)
SELECT s.source_ticket_id, CAST(c.k AS INTEGER) AS rank, c.ticket_id AS similar_ticket_id, c.csat_score,
  c.resolution_time_hours, a.agent_name, ans.m AS latest_agent_message
FROM src s JOIN cand c ON c.category = s.category AND c.subcategory = s.subcategory AND c.k <= 3
LEFT JOIN agents a ON a.agent_id = c.agent_id LEFT JOIN ans ON ans.ticket_id = c.ticket_id
ORDER BY s.source_ticket_id, rank"""

ORACLE_SQL = {
    "workload_balance": WORKLOAD_BALANCE_SQL,
    "training_gaps": TRAINING_GAPS_SQL,
    "screen_companies": SCREEN_COMPANIES_SQL,
    "ticket_breakdown": TICKET_BREAKDOWN_SQL,
    "cohort_patterns": COHORT_PATTERNS_SQL,
    "detractors": DETRACTORS_SQL,
    "emerging_issues": EMERGING_ISSUES_SQL,
    "validate_support_data": VALIDATE_SUPPORT_DATA_SQL,
    "dataset_profile": DATASET_PROFILE_SQL,
    "ticket_conversations": TICKET_CONVERSATIONS_SQL,
    "ticket_text": TICKET_TEXT_SQL,
    "get_company_id_by_name": GET_COMPANY_ID_BY_NAME_SQL,
    "similar_tickets": SIMILAR_TICKETS_SQL,
    "proven_solutions": PROVEN_SOLUTIONS_SQL,
    "best_agents": BEST_AGENTS_SQL,
    "feature_drift": FEATURE_DRIFT_SQL,
    "null_report": NULL_REPORT_SQL,
    "reopened_tickets": REOPENED_TICKETS_SQL,
    "value_distribution": VALUE_DISTRIBUTION_SQL,
    "company_overview_by_name": COMPANY_OVERVIEW_BY_NAME_SQL,
    "recommend_for_queue": RECOMMEND_FOR_QUEUE_SQL,
}

"""Entity lookups: companies, tickets, conversations, customers and agents.

Each lookup takes an optional id; ``None`` means every entity, which is how
the lookups run as batch jobs.  Filters on the id are applied to every input
before aggregation, so a single-entity lookup reads only that entity's rows
wherever Parquet statistics allow.

Message statistics are rolled up once per ticket (``message_rollup``) and
joined on ``ticket_id``; a ticket with a very long thread is reduced by
map-side partial aggregation, never by a per-ticket sort.
"""

from __future__ import annotations

from dataclasses import replace
from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.config import parse_as_of
from deskpulse.functions import vocab as V
from deskpulse.functions.stats import count_if, exact_mean
from deskpulse.sources.tables import Tables

col = F.col


def _eq(name: str, value) -> Optional[Column]:
    return None if value is None else (col(name) == F.lit(value))


def _filter(df: DataFrame, cond: Optional[Column]) -> DataFrame:
    return df if cond is None else df.filter(cond)


def _zero_int(name: str) -> Column:
    """A count that is 0 (not NULL) for entities without rows, as INT."""
    return F.coalesce(col(name), F.lit(0)).cast("int").alias(name)


def _dec_mean(c: Column, dtype: str, integral: bool = False) -> Column:
    """Mean rounded half up to 2 places in the declared decimal type."""
    return F.round(exact_mean(c, integral), 2).cast(dtype)


def last_agent_message(interactions: DataFrame) -> DataFrame:
    """(ticket_id, latest_agent_message): text of the ticket's last AGENT message.

    "Last" is by interaction_timestamp, then interaction_id; the max of a
    struct keyed that way is an ordinary partial aggregate.
    """
    agent = interactions.filter(col("author_type") == "AGENT")
    return agent.groupBy("ticket_id").agg(
        F.max(F.struct("interaction_timestamp", "interaction_id", "message")).alias("_last")
    ).select("ticket_id", col("_last.message").alias("latest_agent_message"))


def message_rollup(t: Tables, ticket_filter: Optional[Column] = None) -> DataFrame:
    """Per-ticket message statistics over distinct messages."""
    msgs = t.interactions_once(ticket_filter, ["ticket_id", "interaction_timestamp", "author_type"])
    counts = msgs.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("interaction_count"),
        count_if(col("author_type") == "CUSTOMER").alias("customer_interactions"),
        count_if(col("author_type") == "AGENT").alias("agent_interactions"),
        count_if(col("author_type") == "SYSTEM").alias("system_interactions"),
        F.min("interaction_timestamp").alias("first_interaction_at"),
    )
    # Repeated rows don't change which message is the last, so texts are not moved to remove them.
    last = F.max(F.struct("interaction_timestamp", "interaction_id", "author_type", "author_name", "message"))
    last_agent = F.max(F.when(col("author_type") == "AGENT",
                              F.struct("interaction_timestamp", "interaction_id", "message")))
    texts = _filter(t.interactions, ticket_filter).groupBy("ticket_id").agg(last.alias("_last"), last_agent.alias("_last_agent"))
    return counts.join(texts, "ticket_id").select(
        "ticket_id", "interaction_count", "customer_interactions", "agent_interactions",
        "system_interactions", "first_interaction_at",
        col("_last.interaction_timestamp").alias("last_interaction_at"),
        col("_last.author_type").alias("last_interaction_author_type"),
        col("_last.author_name").alias("last_interaction_author_name"),
        col("_last.message").alias("last_message"),
        col("_last_agent.message").alias("solution_summary"),
    )


def with_context(tickets: DataFrame, rollup: DataFrame, context: DataFrame) -> DataFrame:
    """Tickets with their message statistics and the context found by their other keys.

    The context is looked up for the keys alone and joined by ticket, so the long texts of
    tickets and messages move once, not with every join.
    """
    added = [c for c in context.columns if c == "ticket_id" or c not in tickets.columns]
    return tickets.join(rollup, "ticket_id", "left").join(context.select(*added), "ticket_id", "left")


# --- companies ---------------------------------------------------------------------

def get_company_id_by_name(t: Tables, name: Optional[str]) -> DataFrame:
    """Companies whose lower-cased name contains ``name`` under LIKE rules.

    ``%`` and ``_`` in ``name`` act as wildcards; padding spaces count; a NULL
    name matches nothing.
    """
    out = t.companies.select("company_id", "company_name", "segment", "company_size", "status", "churn_risk_score")
    if name is None:
        return out.limit(0)
    pattern = F.concat(F.lit("%"), F.lower(F.lit(name)), F.lit("%"))
    return out.filter(F.like(F.lower(col("company_name")), pattern)).orderBy("company_name", "company_id")


def _first_seen(t: Tables, company_id: Optional[str]) -> DataFrame:
    base = _filter(t.tickets, _eq("company_id", company_id)).filter(col("subcategory").isNotNull())
    return base.groupBy("company_id", "subcategory").agg(F.min("created_at").alias("_first_at"))


def get_company_all_tickets(t: Tables, company_id: Optional[str] = None, as_of=None,
                            comments_only: bool = False) -> DataFrame:
    """All tickets of a company (or all companies), newest first, with context.

    ``solution_summary`` is the latest AGENT message (with ``comments_only``
    the latest AGENT COMMENT, skipping closing notices).  ``is_repeat_issue``
    marks a ticket whose company raised the same non-null subcategory earlier.
    """
    as_of = parse_as_of(as_of)
    tk = t.tickets_once(_eq("company_id", company_id))
    if company_id is not None:
        t = t.with_messages_of(t.tickets.filter(_eq("company_id", company_id)))
    rollup = message_rollup(t)
    if comments_only:
        comments = t.interactions_once(col("interaction_type") == "COMMENT",
                                       ["ticket_id", "interaction_timestamp", "author_type", "message"])
        rollup = rollup.drop("solution_summary").join(
            last_agent_message(comments).withColumnRenamed("latest_agent_message", "solution_summary"),
            "ticket_id", "left")
    cust = t.customers_once(columns=["customer_name", "email", "role"]).select(
        "customer_id", "customer_name", col("email").alias("customer_email"), col("role").alias("customer_role"))
    agents = t.agents.select("agent_id", "agent_name", col("team").alias("agent_team"),
                             col("specialization").alias("agent_specialization"))
    comp = t.companies.select("company_id", "company_name")
    keys = t.tickets_once(_eq("company_id", company_id), ["company_id", "customer_id", "agent_id", "subcategory"])
    j = with_context(tk, rollup, keys.join(comp, "company_id", "left").join(cust, "customer_id", "left")
                     .join(agents, "agent_id", "left")
                     .join(_first_seen(t, company_id), ["company_id", "subcategory"], "left"))
    end = F.coalesce(col("closed_at"), V.ts(as_of))
    return j.select(
        "ticket_id", "company_id", "company_name", "created_at", "updated_at", "closed_at", "status", "priority",
        "category", "subcategory", "channel", "subject", "description", "tags", "resolution_time_hours",
        "first_response_time_minutes", "sla_breached", "nps_score", "csat_score", "sentiment", "escalated",
        "reopened_count", "customer_id", "customer_name", "customer_email", "customer_role", "agent_id",
        "agent_name", "agent_team", "agent_specialization",
        F.coalesce(col("interaction_count"), F.lit(0)).alias("interaction_count"),
        F.coalesce(col("customer_interactions"), F.lit(0)).alias("customer_interactions"),
        F.coalesce(col("agent_interactions"), F.lit(0)).alias("agent_interactions"),
        "last_interaction_at", "last_message", "solution_summary",
        V.is_resolved().alias("is_resolved"),
        F.coalesce(V.is_negative(), F.lit(False)).alias("has_negative_sentiment"),
        (V.is_active() & (col("priority") == "CRITICAL")).alias("is_critical_open"),
        F.datediff(F.to_date(end), F.to_date("created_at")).alias("days_open"),
        F.coalesce(col("created_at") > col("_first_at"), F.lit(False)).alias("is_repeat_issue"),
    )


def get_company_info(t: Tables, company_id: Optional[str] = None, as_of=None, days: int = 30) -> DataFrame:
    """Company profile with customers, all-time and T(days) ticket statistics and flags."""
    as_of = parse_as_of(as_of)
    w = V.since(V.instant_cutoff(as_of, days))
    cid = _eq("company_id", company_id)
    tk = t.tickets_once(cid)
    st = col("status")
    per = tk.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("total_tickets_all_time"),
        count_if(st == "OPEN").alias("open_tickets"),
        count_if(st == "IN_PROGRESS").alias("in_progress_tickets"),
        count_if(st == "PENDING_CUSTOMER").alias("pending_customer_tickets"),
        count_if(st == "RESOLVED").alias("resolved_tickets"),
        count_if(st == "CLOSED").alias("closed_tickets"),
        count_if(w).alias("tickets_last_30d"),
        count_if(w & (col("priority") == "CRITICAL")).alias("critical_tickets_30d"),
        count_if(w & (col("priority") == "HIGH")).alias("high_priority_tickets_30d"),
        count_if(w & col("sla_breached")).alias("sla_breached_tickets_30d"),
        count_if(w & col("escalated")).alias("escalated_tickets_30d"),
        count_if(w & V.is_complaint()).alias("complaints_30d"),
        _dec_mean(F.when(w, col("resolution_time_hours")), "decimal(10,2)").alias("avg_resolution_time_hours"),
        _dec_mean(F.when(w, col("first_response_time_minutes")), "decimal(10,2)", True).alias("avg_first_response_minutes"),
        _dec_mean(F.when(w, col("csat_score")), "decimal(3,2)").alias("avg_csat_score"),
        _dec_mean(F.when(w, col("nps_score")), "decimal(5,2)", True).alias("avg_nps_score"),
        count_if(w & (col("sentiment") == "POSITIVE")).alias("positive_sentiment_count"),
        count_if(w & (col("sentiment") == "NEUTRAL")).alias("neutral_sentiment_count"),
        count_if(w & (col("sentiment") == "NEGATIVE")).alias("negative_sentiment_count"),
        count_if(w & (col("sentiment") == "VERY_NEGATIVE")).alias("very_negative_sentiment_count"),
        F.max("created_at").alias("last_ticket_date"),
    )
    # a customer is active with a recent ticket at any company
    recent_customers = t.tickets.filter(w).select("customer_id").distinct().withColumn("_recent", F.lit(True))
    cust = (_filter(t.customers, cid).select("company_id", "customer_id").distinct()
            .join(recent_customers, "customer_id", "left")
            .groupBy("company_id").agg(F.count(F.lit(1)).alias("total_customers"),
                                       count_if(col("_recent")).alias("active_customers_30d")))
    comp = _filter(t.companies, cid)
    j = comp.join(cust, "company_id", "left").join(per, "company_id", "left")
    counts = ["total_customers", "active_customers_30d", "total_tickets_all_time", "open_tickets",
              "in_progress_tickets", "pending_customer_tickets", "resolved_tickets", "closed_tickets",
              "tickets_last_30d", "critical_tickets_30d", "high_priority_tickets_30d", "sla_breached_tickets_30d",
              "escalated_tickets_30d", "complaints_30d"]
    sent = ["positive_sentiment_count", "neutral_sentiment_count", "negative_sentiment_count",
            "very_negative_sentiment_count"]
    return j.select(
        "company_id", "company_name", "tax_id", "segment", "company_size", "contract_start_date",
        "monthly_transaction_volume", "status", "churn_risk_score", col("created_at").alias("company_created_at"),
        *[_zero_int(c) for c in counts],
        "avg_resolution_time_hours", "avg_first_response_minutes", "avg_csat_score", "avg_nps_score",
        *[_zero_int(c) for c in sent],
        (col("churn_risk_score") > V.HIGH_RISK).alias("is_high_churn_risk"),
        (F.coalesce(col("complaints_30d"), F.lit(0)) >= 2).alias("has_recent_complaints"),
        (F.coalesce(col("sla_breached_tickets_30d"), F.lit(0)) > 0).alias("has_sla_violations"),
        ((F.coalesce(col("open_tickets"), F.lit(0)) > 0)
         & (F.coalesce(col("critical_tickets_30d"), F.lit(0)) > 0)).alias("has_critical_open_tickets"),
        "last_ticket_date",
        F.datediff(V.as_of_date(as_of), F.to_date("last_ticket_date")).cast("int").alias("days_since_last_ticket"),
    ).orderBy("company_id")


def get_company_tickets_summary(t: Tables, company_id: Optional[str] = None) -> DataFrame:
    """All-time ticket summary per company, ticketless companies included."""
    cid = _eq("company_id", company_id)
    tk = t.tickets_once(cid)
    if company_id is not None:
        t = t.with_messages_of(t.tickets.filter(cid))
    msgs = t.interactions_once(columns=["ticket_id"]).groupBy("ticket_id").agg(F.count(F.lit(1)).alias("_n"))
    st = col("status")
    per = tk.join(msgs, "ticket_id", "left").groupBy("company_id").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        count_if(st == "OPEN").alias("open_tickets"),
        count_if(st == "IN_PROGRESS").alias("in_progress_tickets"),
        count_if(st == "RESOLVED").alias("resolved_tickets"),
        count_if(st == "CLOSED").alias("closed_tickets"),
        count_if(st == "CANCELLED").alias("cancelled_tickets"),
        count_if(col("priority") == "CRITICAL").alias("critical_priority_tickets"),
        count_if(col("priority") == "HIGH").alias("high_priority_tickets"),
        count_if(col("sla_breached")).alias("sla_breached_tickets"),
        count_if(col("escalated")).alias("escalated_tickets"),
        _dec_mean(col("resolution_time_hours"), "decimal(10,2)").alias("avg_resolution_time_hours"),
        _dec_mean(col("first_response_time_minutes"), "decimal(10,2)", True).alias("avg_first_response_time_minutes"),
        _dec_mean(col("csat_score"), "decimal(3,2)").alias("avg_csat_score"),
        _dec_mean(col("nps_score"), "decimal(5,2)", True).alias("avg_nps_score"),
        F.sum("_n").alias("total_interactions"),
        F.min("created_at").alias("first_ticket_date"),
        F.max("created_at").alias("last_ticket_date"),
    )
    comp = _filter(t.companies, cid).select("company_id", "company_name", col("segment").alias("company_segment"),
                                             "company_size")
    j = comp.join(per, "company_id", "left")
    counts = ["total_tickets", "open_tickets", "in_progress_tickets", "resolved_tickets", "closed_tickets",
              "cancelled_tickets", "critical_priority_tickets", "high_priority_tickets", "sla_breached_tickets",
              "escalated_tickets"]
    return j.select(
        "company_id", "company_name", "company_segment", "company_size",
        *[F.coalesce(col(c), F.lit(0)).cast("int").alias(c) for c in counts],
        "avg_resolution_time_hours", "avg_first_response_time_minutes", "avg_csat_score", "avg_nps_score",
        F.coalesce(col("total_interactions"), F.lit(0)).cast("int").alias("total_interactions"),
        "first_ticket_date", "last_ticket_date",
    ).orderBy("company_id")


def company_overview_by_name(t: Tables, name: Optional[str]) -> DataFrame:
    """The ticket summary of the first company whose name matches ``name``.

    No match gives no row (a failed search never widens to all companies).
    Companies, tickets and messages are reduced to the chosen company's before
    anything is aggregated.
    """
    first = get_company_id_by_name(t, name).orderBy("company_name", "company_id").limit(1).select("company_id")
    companies, tickets = (df.join(F.broadcast(first), "company_id", "left_semi") for df in (t.companies, t.tickets))
    return get_company_tickets_summary(replace(t, companies=companies, tickets=tickets).with_messages_of(tickets))


# --- tickets -----------------------------------------------------------------------

def get_ticket_by_id(t: Tables, ticket_id: Optional[str] = None) -> DataFrame:
    """A ticket (or every ticket) with company, customer, agent and message counts."""
    tid = _eq("ticket_id", ticket_id)
    tk = t.tickets_once(tid)
    comp = t.companies.select("company_id", "company_name", col("segment").alias("company_segment"),
                              "company_size", col("status").alias("company_status"), "churn_risk_score",
                              "contract_start_date", "monthly_transaction_volume")
    cust = t.customers_once(columns=["customer_name", "email", "phone", "role"]).select(
        "customer_id", "customer_name", col("email").alias("customer_email"), col("phone").alias("customer_phone"),
        col("role").alias("customer_role"))
    agents = t.agents.select("agent_id", "agent_name", col("email").alias("agent_email"),
                             col("team").alias("agent_team"), col("specialization").alias("agent_specialization"),
                             col("avg_csat").alias("agent_avg_csat"),
                             col("tickets_resolved").alias("agent_tickets_resolved"))
    roll = message_rollup(t, tid)
    keys = t.tickets_once(tid, ["company_id", "customer_id", "agent_id"])
    j = with_context(tk, roll, keys.join(comp, "company_id", "left").join(cust, "customer_id", "left")
                     .join(agents, "agent_id", "left"))
    zero = ["interaction_count", "customer_interactions", "agent_interactions", "system_interactions"]
    j = j.fillna(0, subset=zero)
    return j.select(
        "ticket_id", "company_id", "customer_id", "agent_id", "created_at", "updated_at", "closed_at", "status",
        "priority", "category", "subcategory", "channel", "subject", "description", "tags",
        "resolution_time_hours", "first_response_time_minutes", "sla_breached", "nps_score", "csat_score",
        "sentiment", "escalated", "reopened_count", "related_ticket_ids",
        "company_name", "company_segment", "company_size", "company_status", "churn_risk_score",
        "contract_start_date", "monthly_transaction_volume",
        "customer_name", "customer_email", "customer_phone", "customer_role",
        "agent_name", "agent_email", "agent_team", "agent_specialization", "agent_avg_csat", "agent_tickets_resolved",
        *zero, "first_interaction_at", "last_interaction_at", "last_interaction_author_type",
        "last_interaction_author_name", "last_message",
    ).orderBy("ticket_id")


INTERACTION_COLUMNS = ["interaction_id", "interaction_timestamp", "author_type", "author_id", "author_name",
                       "message", "interaction_type", "channel", "attachments"]


def get_ticket_interactions(t: Tables, ticket_id: Optional[str] = None) -> DataFrame:
    """Every message of a ticket (or all tickets) with ticket and company context."""
    tid = _eq("ticket_id", ticket_id)
    msgs = t.interactions_once(tid).select("ticket_id", *INTERACTION_COLUMNS)
    tk = t.tickets_once(tid).select(
        "ticket_id", col("subject").alias("ticket_subject"), col("status").alias("ticket_status"),
        col("priority").alias("ticket_priority"), col("category").alias("ticket_category"), "company_id")
    j = msgs.join(tk, "ticket_id").join(t.companies.select("company_id", "company_name"), "company_id")
    return j.select("ticket_id", "ticket_subject", "ticket_status", "ticket_priority", "ticket_category",
                    "company_id", "company_name", *INTERACTION_COLUMNS
                    ).orderBy("ticket_id", "interaction_timestamp", "interaction_id")


CONVERSATION_FIELDS = ["timestamp", "author_type", "author_name", "message", "interaction_type"]


def get_ticket_full_conversation(t: Tables, ticket_id: Optional[str] = None,
                                 page: Optional[str] = None) -> DataFrame:
    """One row per ticket with its details and the ordered conversation.

    ``interactions`` is an array of (timestamp, author_type, author_name,
    message, interaction_type) ordered by time, then message id; NULL with
    ``interaction_count`` 0 when the ticket has no messages.  With
    ``page='day'`` a ticket yields one row per UTC day of messages
    (``page_start``), which bounds the array of a ticket whose thread spans a
    very long time.
    """
    tid = _eq("ticket_id", ticket_id)
    msgs = t.interactions_once(tid, ["ticket_id", "interaction_timestamp", "author_type", "author_name", "message",
                                     "interaction_type"])
    keys = ["ticket_id"]
    if page == "day":
        msgs = msgs.withColumn("page_start", F.to_date("interaction_timestamp"))
        keys.append("page_start")
    elif page is not None:
        raise ValueError("page must be None or 'day'")
    entry = F.struct(col("interaction_timestamp").alias("timestamp"), col("interaction_id").alias("_id"),
                     "author_type", "author_name", "message", "interaction_type")
    # Sort per (ticket, UTC day) first, so a long thread is ordered by many
    # tasks; the ticket step only orders its day arrays and concatenates them.
    by_day = msgs.groupBy(*keys, F.to_date("interaction_timestamp").alias("_day")).agg(
        F.sort_array(F.collect_list(entry)).alias("_a"), F.count(F.lit(1)).alias("_n"))
    conv = by_day.groupBy(*keys).agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("_day", "_a"))), lambda d: d["_a"])).alias("_a"),
        F.sum("_n").alias("interaction_count"))
    conv = conv.select(*keys, "interaction_count", F.transform(
        "_a", lambda s: F.struct(*[s[c].alias(c) for c in CONVERSATION_FIELDS])).alias("interactions"))
    tk = t.tickets_once(tid)
    comp = t.companies.select("company_id", "company_name", col("segment").alias("company_segment"), "company_size")
    cust = t.customers_once(columns=["customer_name", "email", "role"]).select(
        "customer_id", "customer_name", col("email").alias("customer_email"), col("role").alias("customer_role"))
    agents = t.agents.select("agent_id", "agent_name", col("team").alias("agent_team"),
                             col("specialization").alias("agent_specialization"))
    j = (tk.join(comp, "company_id", "left").join(cust, "customer_id", "left")
         .join(agents, "agent_id", "left").join(conv, "ticket_id", "left"))
    extra = ["page_start"] if page == "day" else []
    return j.select(
        "ticket_id", "company_id", "company_name", "company_segment", "company_size", "customer_id", "customer_name",
        "customer_email", "customer_role", "agent_id", "agent_name", "agent_team", "agent_specialization",
        "created_at", "updated_at", "closed_at",
        "status", "priority", "category", "subcategory", "channel", "subject", "description",
        "resolution_time_hours", "sla_breached", "csat_score", "nps_score", "sentiment", *extra,
        F.coalesce(col("interaction_count"), F.lit(0)).alias("interaction_count"), "interactions",
    )


# --- customers and agents -------------------------------------------------------------

def get_customer_info(t: Tables, customer_id: Optional[str] = None, as_of=None) -> DataFrame:
    """Customer profile with company and ticket statistics."""
    as_of = parse_as_of(as_of)
    cid = _eq("customer_id", customer_id)
    per = t.tickets_once(cid).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        count_if(col("status") == "OPEN").alias("open_tickets"),
        count_if(col("status") == "CLOSED").alias("closed_tickets"),
        _dec_mean(col("csat_score"), "decimal(3,2)").alias("avg_csat_score"),
        _dec_mean(col("nps_score"), "decimal(5,2)", True).alias("avg_nps_score"),
        F.max("created_at").alias("last_ticket_date"),
    )
    cust = t.customers_once(cid)
    comp = t.companies.select("company_id", "company_name", col("segment").alias("company_segment"), "company_size")
    j = cust.join(comp, "company_id").join(per, "customer_id", "left")
    return j.select(
        "customer_id", "customer_name", "email", col("ssn").alias("person_tax_id"), "birth_date", "phone", "role",
        col("created_at").alias("customer_created_at"), "company_id", "company_name", "company_segment",
        "company_size",
        *[F.coalesce(col(c), F.lit(0)).cast("int").alias(c) for c in ("total_tickets", "open_tickets", "closed_tickets")],
        "avg_csat_score", "avg_nps_score", "last_ticket_date",
        F.datediff(V.as_of_date(as_of), F.to_date("last_ticket_date")).cast("int").alias("days_since_last_ticket"),
    ).orderBy("customer_id")


def get_agent_info(t: Tables, agent_id: Optional[str] = None, as_of=None, days: int = 30) -> DataFrame:
    """Agent profile with stored ratings, current load, speed and T(days) results."""
    as_of = parse_as_of(as_of)
    aid = _eq("agent_id", agent_id)
    w = V.since(V.instant_cutoff(as_of, days))
    per = t.tickets_once(aid).filter(col("agent_id").isNotNull()).groupBy("agent_id").agg(
        count_if(V.is_active()).alias("current_open_tickets"),
        _dec_mean(col("resolution_time_hours"), "decimal(10,2)").alias("avg_resolution_time_hours"),
        _dec_mean(col("first_response_time_minutes"), "decimal(10,2)", True).alias("avg_first_response_minutes"),
        count_if(w).alias("tickets_last_30d"),
        count_if(w & V.is_resolved()).alias("resolved_last_30d"),
        _dec_mean(F.when(w, col("csat_score")), "decimal(3,2)").alias("avg_csat_last_30d"),
        count_if(w & col("sla_breached")).alias("sla_breached_last_30d"),
    )
    j = _filter(t.agents, aid).join(per, "agent_id", "left")
    return j.select(
        "agent_id", "agent_name", "email", "team", "specialization", "hire_date",
        col("created_at").alias("agent_created_at"), "avg_csat", "tickets_resolved",
        _zero_int("current_open_tickets"), "avg_resolution_time_hours", "avg_first_response_minutes",
        _zero_int("tickets_last_30d"), _zero_int("resolved_last_30d"), "avg_csat_last_30d", _zero_int("sla_breached_last_30d"),
    ).orderBy("agent_id")

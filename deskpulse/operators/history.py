"""How the desk developed: reply times, the backlog of past days, what moved the
net promoter score, and each company's weekly health.

Everything is counted first and ordered afterwards, so windows only run over one
row per day or week, never over all messages or tickets of a large account.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions import vocab as V
from deskpulse.functions.stats import count_if, mean_double, ratio, with_scalars
from deskpulse.sources.tables import Tables

col = F.col

#: Agent messages that don't answer the customer.
NO_ANSWER = ["INTERNAL_NOTE", "STATUS_CHANGE"]
FINISHED = ["RESOLVED", "CLOSED", "CANCELLED"]
#: First day of the backlog history.
FIRST_DAY = date(2025, 1, 1)
NPS_DIMENSIONS = ["category", "subcategory", "priority", "channel", "segment"]
WEEKS = 13
#: Hours that make up an issue's usual volume, how many times that volume is a burst, and from how many companies.
BASELINE_HOURS, BURST_FACTOR, BURST_COMPANIES = 672, 3, 3


def customer_waits(t: Tables) -> DataFrame:
    """One row per wait of a customer: `ticket_id`, `asked` (first message since the last
    answer), and `answered` and `agent_id` of the answer, null while there is none.

    All messages up to and including an answer share the number of answers before them.
    That number is the answers of earlier days plus those earlier on the same day, so a
    thread of any length is ordered day by day, in parallel."""
    answer = (col("author_type") == "AGENT") & ~F.coalesce(col("interaction_type").isin(NO_ANSWER), F.lit(False))
    rows = t.interactions_once((col("author_type") == "CUSTOMER") | answer, columns=[
        "ticket_id", "interaction_timestamp", "author_type", "author_id"])
    rows = rows.select("ticket_id", "interaction_id", "author_id", col("interaction_timestamp").alias("at"),
                       F.to_date("interaction_timestamp").alias("day"), (col("author_type") == "AGENT").cast("int").alias("answer"))
    earlier = Window.partitionBy("ticket_id", "day").orderBy("at", "interaction_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("earlier", F.coalesce(F.sum("answer").over(earlier), F.lit(0)))
    before = Window.partitionBy("ticket_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("ticket_id", "day").agg(F.sum("answer").alias("answers"))
    days = days.select("ticket_id", "day", F.coalesce(F.sum("answers").over(before), F.lit(0)).alias("before"))
    answered = col("answer") == 1
    return (rows.join(days, ["ticket_id", "day"]).groupBy("ticket_id", (col("before") + col("earlier")).alias("number"))
            .agg(F.min(F.when(~answered, col("at"))).alias("asked"), F.max(F.when(answered, col("at"))).alias("answered"),
                 F.max(F.when(answered, col("author_id"))).alias("agent_id"))
            .filter(col("asked").isNotNull()).drop("number"))


def agent_reply_times(t: Tables) -> DataFrame:
    """Per agent and month of the reply: replies, and the median and 90th percentile of the
    minutes that customers had waited for them."""
    minutes = (F.unix_micros("answered") - F.unix_micros("asked")) / 60e6
    found = (customer_waits(t).filter(col("answered").isNotNull() & col("agent_id").isNotNull())
             .groupBy("agent_id", F.trunc("answered", "month").alias("month"))
             .agg(F.count(F.lit(1)).alias("replies"), F.percentile(minutes, F.array(F.lit(0.5), F.lit(0.9))).alias("p")))
    return found.join(t.agents.select("agent_id", "agent_name", "team"), "agent_id", "left").select(
        "agent_id", "month", "agent_name", "team", "replies", col("p")[0].alias("median_wait_minutes"),
        col("p")[1].alias("p90_wait_minutes"))


def backlog_history(t: Tables, as_of: datetime, first_day: date = FIRST_DAY) -> DataFrame:
    """Tickets opened, finished and unfinished at the end of each day up to the last complete
    one, per priority. A finished ticket without a valid end is left out.

    Each ticket is one event when it opens and one when it ends; the backlog is the running
    sum over days with events, and each such day also fills those up to the next."""
    last_day = (as_of - timedelta(days=1)).date()
    ended = F.coalesce(col("status").isin(FINISHED), F.lit(False))
    tickets = t.tickets_once(columns=["priority", "status", "created_at", "closed_at"]).filter(
        ~ended | (col("closed_at") >= col("created_at")))
    opens = F.struct(F.to_date("created_at").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("finished"))
    ends = F.struct(F.to_date("closed_at").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("finished"))
    days = (tickets.select("priority", F.explode(F.when(ended, F.array(opens, ends)).otherwise(F.array(opens))).alias("e"))
            .groupBy("priority", "e.day").agg(F.sum("e.opened").alias("opened"), F.sum("e.finished").alias("finished")))
    order = Window.partitionBy("priority").orderBy("day")
    days = days.withColumns({
        "backlog": F.sum(col("opened") - col("finished")).over(order),
        "from": F.greatest(F.when(F.lag("day").over(order).isNull(), F.lit(first_day)).otherwise(col("day")), F.lit(first_day)),
        "to": F.least(F.coalesce(F.date_sub(F.lead("day").over(order), 1), F.lit(last_day)), F.lit(last_day))})
    filled = days.filter(col("from") <= col("to")).withColumn("event", col("day")).withColumn(
        "day", F.explode(F.sequence("from", "to")))
    same = col("day") == col("event")
    return filled.select("day", "priority", F.when(same, col("opened")).otherwise(0).cast("long").alias("opened"),
                         F.when(same, col("finished")).otherwise(0).cast("long").alias("finished"),
                         F.when(col("day") >= col("event"), col("backlog")).otherwise(0).cast("long").alias("backlog"))


def explain_nps_change(t: Tables, as_of: datetime, days: int = 30) -> DataFrame:
    """How much each issue type, priority, channel and segment moved the net promoter score
    against the period before. The contributions of a dimension add up to the whole change.

    Responses are counted per company and issue first, so a large account meets its segment
    in a few rows; all dimensions are then summed in one pass."""
    current = col("created_at") >= V.ts(V.day_cutoff(as_of, days))
    rated = t.tickets_once(V.since(V.day_cutoff(as_of, 2 * days)) & col("nps_score").between(0, 10),
                           columns=["company_id", *NPS_DIMENSIONS[:-1], "nps_score", "created_at"])
    net = F.when(col("nps_score") >= 9, 1).when(col("nps_score") <= 6, -1).otherwise(0)
    counts = rated.groupBy("company_id", *NPS_DIMENSIONS[:-1]).agg(
        count_if(current).alias("current_responses"), count_if(~current).alias("previous_responses"),
        F.sum(F.when(current, net).otherwise(0)).alias("current_net"), F.sum(F.when(~current, net).otherwise(0)).alias("previous_net"))
    counts = counts.join(t.companies.select("company_id", "segment"), "company_id", "left")
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), col(d).alias("value")) for d in NPS_DIMENSIONS]))
    sums = ["current_responses", "previous_responses", "current_net", "previous_net"]
    found = counts.select(pairs.alias("d"), *sums).groupBy("d.dimension", "d.value").agg(*[F.sum(c).alias(c) for c in sums])
    whole = Window.partitionBy("dimension")  # one row per value

    def share(period: str):
        return F.coalesce(ratio(100 * col(f"{period}_net"), F.sum(f"{period}_responses").over(whole)), F.lit(0.0))

    return found.select(
        "dimension", "value", "current_responses", "previous_responses",
        ratio(100 * col("current_net"), col("current_responses")).alias("current_nps"),
        ratio(100 * col("previous_net"), col("previous_responses")).alias("previous_nps"),
        (share("current") - share("previous")).alias("contribution"))


def company_health_trend(t: Tables, as_of: datetime, weeks: int = WEEKS) -> DataFrame:
    """Tickets, ratings and SLA breaches of each company in every complete week of the last
    quarter, with the change from the week before; only companies with a ticket then."""
    this_week = V.day_cutoff(as_of, as_of.weekday())
    starts = [this_week - timedelta(weeks=k) for k in range(weeks, 0, -1)]
    tickets = t.tickets_once(V.since(starts[0]) & (col("created_at") < V.ts(this_week)), columns=[
        "company_id", "created_at", "csat_score", "nps_score", "sla_breached"])
    weekly = tickets.groupBy("company_id", V.week_start().alias("week")).agg(
        F.count(F.lit(1)).alias("ticket_count"), mean_double(col("csat_score")).alias("avg_csat"),
        mean_double(col("nps_score"), integral=True).alias("avg_nps"), count_if(col("sla_breached")).alias("sla_breaches"))
    known = weekly.groupBy("company_id").agg(F.map_from_entries(F.collect_list(F.struct(
        "week", F.struct("ticket_count", "avg_csat", "avg_nps", "sla_breaches")))).alias("weeks"))
    found = known.join(t.companies.select("company_id", "company_name"), "company_id").withColumn(
        "week", F.explode(F.array(*map(V.ts, starts))))

    def measures(week):
        own = F.try_element_at("weeks", week)
        count, breaches = (F.coalesce(own[c], F.lit(0)) for c in ("ticket_count", "sla_breaches"))
        return {"ticket_count": count, "avg_csat": own["avg_csat"], "avg_nps": own["avg_nps"], "sla_breaches": breaches,
                "breach_rate_pct": ratio(100 * breaches, count)}

    now, before = measures(col("week")), measures(col("week") - F.expr("INTERVAL 7 DAYS"))
    later = col("week") > V.ts(starts[0])
    changes = {"ticket_change": "ticket_count", "csat_change": "avg_csat", "breach_rate_change": "breach_rate_pct"}
    return found.select("company_id", "week", "company_name", *[value.alias(name) for name, value in now.items()],
                        *[F.when(later, now[c] - before[c]).alias(name) for name, c in changes.items()])


def detect_incidents(t: Tables) -> DataFrame:
    """Past outages: runs of hours in which several companies opened far more tickets on one
    issue than in the four weeks before, with their extent. Tickets without an issue code are
    left out, and so are the first four weeks, which have nothing to compare with.

    Windows run over one row per issue and hour, whatever the number of tickets."""
    issue = ["category", "subcategory"]
    tickets = t.tickets_once(columns=[*issue, "company_id", "created_at"]).withColumn(
        "hour", F.floor(F.unix_seconds("created_at") / 3600))
    by_company = (tickets.filter(col("subcategory").isNotNull()).groupBy(*issue, "hour", "company_id")
                  .agg(F.count(F.lit(1)).alias("own")))
    in_order = Window.partitionBy(*issue).orderBy("hour")
    hours = by_company.groupBy(*issue, "hour").agg(F.sum("own").alias("in_hour"), F.count("company_id").alias("from_companies"))
    hours = hours.withColumn("earlier", F.coalesce(F.sum("in_hour").over(in_order.rangeBetween(-BASELINE_HOURS, -1)), F.lit(0)))
    bursts = with_scalars(hours, tickets.agg(F.min("hour").alias("first_hour"))).filter(
        (col("from_companies") >= BURST_COMPANIES) & (col("in_hour") * BASELINE_HOURS > col("earlier") * BURST_FACTOR)
        & (col("hour") >= col("first_hour") + BASELINE_HOURS))
    # hours that follow each other differ from their numbers by the same amount
    runs = bursts.withColumn("run", col("hour") - F.row_number().over(in_order))
    found = runs.join(by_company, [*issue, "hour"]).groupBy(*issue, "run").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last"), F.sum("own").alias("tickets"),
        F.count_distinct("company_id").alias("companies"), F.max("in_hour").alias("peak_tickets"),
        F.min_by("earlier", "hour").alias("earlier"))
    return found.select(*issue, F.timestamp_seconds(col("first") * 3600).alias("started_at"),
                        F.timestamp_seconds((col("last") + 1) * 3600).alias("ended_at"), "tickets", "companies", "peak_tickets",
                        (col("earlier") / BASELINE_HOURS).alias("baseline"))

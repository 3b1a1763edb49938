"""Business vocabulary of the support desk, each term defined once as a Column.

Status, priority, category and sentiment values are compared exactly and
case-sensitively.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ticket statuses, priorities (least to most severe) and sentiments as stored.
STATUSES = ["OPEN", "IN_PROGRESS", "PENDING_CUSTOMER", "RESOLVED", "CLOSED", "CANCELLED"]
PRIORITIES = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]
SENTIMENTS = ["POSITIVE", "NEUTRAL", "NEGATIVE", "VERY_NEGATIVE"]

# SLA target hours per priority.
SLA_TARGET_HOURS = {"CRITICAL": 4, "HIGH": 8, "MEDIUM": 24, "LOW": 48}

# Labels of the retention actions, first matching rule wins.
ACTION_IMMEDIATE = "IMMEDIATE: Schedule executive call"
ACTION_URGENT = "URGENT: Escalate to account manager"
ACTION_HIGH = "HIGH: Proactive outreach needed"
ACTION_MEDIUM = "MEDIUM: Review SLA compliance"
ACTION_MONITOR = "Monitor closely"

HIGH_RISK = 0.7


def c(name: str) -> Column:
    return F.col(name)


def is_resolved(status: str = "status") -> Column:
    return c(status).isin("RESOLVED", "CLOSED")


def is_active(status: str = "status") -> Column:
    return c(status).isin("OPEN", "IN_PROGRESS")


def is_urgent(priority: str = "priority") -> Column:
    return c(priority).isin("HIGH", "CRITICAL")


def is_complaint(category: str = "category") -> Column:
    return c(category) == "COMPLAINT"


def is_negative(sentiment: str = "sentiment") -> Column:
    return c(sentiment).isin("NEGATIVE", "VERY_NEGATIVE")


def is_true(flag: str) -> Column:
    """A nullable boolean that counts only when it is TRUE."""
    return F.coalesce(c(flag), F.lit(False))


def severity_rank(priority: str = "priority") -> Column:
    """1 = CRITICAL … 4 = LOW, 5 for anything else (sorts last)."""
    p = c(priority)
    return (
        F.when(p == "CRITICAL", 1)
        .when(p == "HIGH", 2)
        .when(p == "MEDIUM", 3)
        .when(p == "LOW", 4)
        .otherwise(5)
    )


def sla_target_hours(priority: str = "priority") -> Column:
    p = c(priority)
    out = None
    for k, v in SLA_TARGET_HOURS.items():
        out = (F.when(p == k, F.lit(v)) if out is None else out.when(p == k, F.lit(v)))
    return out.otherwise(F.lit(None).cast("int"))


def nps_class(score: str = "nps_score") -> Column:
    s = c(score)
    return (
        F.when((s >= 9) & (s <= 10), "Promoter (9-10)")
        .when((s >= 7) & (s <= 8), "Passive (7-8)")
        .when((s >= 0) & (s <= 6), "Detractor (0-6)")
    )


def risk_level(score: Column) -> Column:
    """Churn risk band with strict lower edges; NULL stays NULL."""
    return (
        F.when(score > 0.7, "Critical")
        .when(score > 0.5, "High")
        .when(score > 0.3, "Medium")
        .when(score.isNotNull(), "Low")
    )


def risk_level_rank(level: Column) -> Column:
    return (
        F.when(level == "Critical", 1)
        .when(level == "High", 2)
        .when(level == "Medium", 3)
        .when(level == "Low", 4)
        .otherwise(5)
    )


# --- time windows --------------------------------------------------------------

def day_cutoff(as_of: datetime, days: int) -> datetime:
    """D(n): midnight of as_of's UTC date minus n days (reports and features)."""
    midnight = as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    return midnight - timedelta(days=days)


def instant_cutoff(as_of: datetime, days: int) -> datetime:
    """T(n): the instant as_of minus n days (entity lookups)."""
    return as_of - timedelta(days=days)


def ts(value: datetime) -> Column:
    """A timestamp literal; aware datetimes convert without the local zone."""
    return F.lit(value)


def since(cutoff: datetime, col: str = "created_at") -> Column:
    return c(col) >= ts(cutoff)


def as_of_date(as_of: datetime) -> Column:
    return F.lit(as_of.date())


def week_start(col: str = "created_at") -> Column:
    """Monday 00:00 UTC of the timestamp's week (needs a UTC session)."""
    return F.date_trunc("week", c(col))

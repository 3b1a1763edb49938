"""The five support tables (plus the sentiment lexicon) as one bundle.

Fact tables may hold exact repeated rows (a ticket or message written twice).
Repeats share their key, so operators de-duplicate on the key *after* their
own filters (``once``): the filter still reaches the Parquet scan, and the
de-duplication shuffle is keyed on a near-unique id, so it never skews.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from typing import Optional, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import output_root

SUPPORT_TABLES = ("companies", "customers", "agents", "tickets", "ticket_interactions")

KEYS = {
    "companies": "company_id",
    "customers": "customer_id",
    "agents": "agent_id",
    "tickets": "ticket_id",
    "ticket_interactions": "interaction_id",
}


def once(df: DataFrame, key: str, where: Optional[Column] = None,
         columns: Optional[Sequence[str]] = None) -> DataFrame:
    """Rows of ``df`` (optionally filtered) with each ``key`` value once.

    Rows equal in ``key`` are copies of one record, so keeping any one of them
    is exact.  Filtering first keeps predicates below the aggregation that
    implements the de-duplication, where Parquet can use them.  With
    ``columns`` the rows are projected first and de-duplicated with a hash
    ``distinct`` (copies stay equal under any projection), which avoids the
    sort-based aggregation ``dropDuplicates`` needs for string columns.
    """
    if where is not None:
        df = df.filter(where)
    if columns is not None:
        cols = list(dict.fromkeys([key, *columns]))
        return df.select(*cols).distinct()
    return df.dropDuplicates([key])


@dataclass
class Tables:
    companies: DataFrame
    customers: DataFrame
    agents: DataFrame
    tickets: DataFrame
    interactions: DataFrame
    lexicon: Optional[DataFrame] = None

    def created_by(self, moment: Column) -> Tables:
        """The tables as far as their rows existed at ``moment``.  Tickets keep
        their current state: no history of it is stored."""
        def known(df: DataFrame, column: str = "created_at") -> DataFrame:
            return df.filter(F.col(column).isNull() | (F.col(column) <= moment))

        return replace(self, companies=known(self.companies), customers=known(self.customers),
                       tickets=known(self.tickets), interactions=known(self.interactions, "interaction_timestamp"))

    def with_messages_of(self, tickets: DataFrame) -> Tables:
        """The tables with only the messages of some tickets, picked before
        anything else is done with messages."""
        return replace(self, interactions=self.interactions.join(tickets.select("ticket_id"), "ticket_id", "left_semi"))

    # De-duplicated views.  Companies and agents hold unique keys.
    def tickets_once(self, where: Optional[Column] = None, columns: Optional[Sequence[str]] = None) -> DataFrame:
        return once(self.tickets, "ticket_id", where, columns)

    def interactions_once(self, where: Optional[Column] = None,
                          columns: Optional[Sequence[str]] = None) -> DataFrame:
        return once(self.interactions, "interaction_id", where, columns)

    def customers_once(self, where: Optional[Column] = None,
                       columns: Optional[Sequence[str]] = None) -> DataFrame:
        return once(self.customers, "customer_id", where, columns)


def read_if_stored(spark: SparkSession, path: str) -> Optional[DataFrame]:
    """The Parquet table at ``path``, or None if nothing was written there yet;
    any other read error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows stored under the output root and read back, for results that several steps
    read: they are computed once, and a lost executor costs a re-read."""
    path = f"{output_root(df.sparkSession)}/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_tables(spark: SparkSession, path: str) -> Tables:
    """Read ``{path}/{name}.parquet`` for every support table."""

    def rd(name: str) -> DataFrame:
        return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")

    # the lexicon is optional; only text scoring needs it
    lexicon = read_if_stored(spark, f"{path.rstrip('/')}/sentiment_lexicon.parquet")
    return Tables(
        companies=rd("companies"),
        customers=rd("customers"),
        agents=rd("agents"),
        tickets=rd("tickets"),
        interactions=rd("ticket_interactions"),
        lexicon=lexicon,
    )

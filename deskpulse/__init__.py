"""deskpulse: customer-support and churn analytics on Apache Spark.

Every operator takes a :class:`deskpulse.sources.tables.Tables` bundle (or the
DataFrames it needs) plus explicit parameters such as ``as_of`` and returns a
lazy DataFrame.  Nothing is collected to the driver; Catalyst and AQE choose
the physical plan.
"""

__version__ = "0.1.0"

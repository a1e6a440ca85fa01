"""strata: a PySpark engine for web access-log analytics.

Raw log lines (CSV text) and two document collections (user accounts and an
IP-reputation feed) are landed as all-text *bronze* tables, cleaned and joined
into one typed *silver* event table, and aggregated into twelve *gold* tables
and four reports on security, performance, users and business KPIs.  Every
step is a DataFrame transformation that Catalyst plans and Spark executes on
the cluster; incremental maintenance runs on Structured Streaming.
"""

__version__ = "0.1.0"

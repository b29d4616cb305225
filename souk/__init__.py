"""souk: a Spark-native marketplace analytics library.

Raw customer, product, order, order-line and order-status-change tables are landed
(bronze), cleaned with deterministic deduplication and data-quality counts (silver),
modelled as a star schema (gold) and summarised into KPI and report tables. Every
transformation is a ``DataFrame -> DataFrame`` function built from Spark's own
operators, so Catalyst plans it and the work is spread over the cluster.

Sub-packages:
    sources    declared schemas, source reads, stored-table reads and writes
    functions  column expressions (text, money, dates, percentages)
    operators  cleaning, surrogate keys, silver, star schema, KPIs and reports
    plans      whole jobs from source folders, and the end-to-end refresh
    streaming  Structured Streaming jobs over the order-line and status-change feeds
"""

__version__ = "0.1.0"

"""roamcart: order and customer analytics for an eSIM store, as Spark jobs.

Raw order-status logs, users, exchange rates and a country lookup become an
orders mart (one row per order, sequenced per customer) and a customers mart
(one row per registered user), kept current by daily incremental upserts or a
status stream, with type-2 rate history, metrics, reports and data checks.
"""

__version__ = "0.1.0"

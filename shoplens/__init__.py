"""Spark analytics for an online shop.

From nine raw tables (customers, products, click events, orders, order lines,
deliveries, returns, memberships and benefit uses) the package builds staging
views, intermediate models and marts for conversion funnels, product
performance, delivery service levels, returns, customer lifetime value, daily
revenue, membership impact and cohort retention, plus data-quality checks and
streaming jobs over the event and order feeds.

Every model is a plain function from DataFrames to a DataFrame built from
Spark's built-in expressions, so Catalyst plans the whole build as one query
and the same code runs on a laptop or a cluster.
"""

DEFAULT_AS_OF = "2025-06-30"

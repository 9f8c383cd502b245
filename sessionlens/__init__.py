"""sessionlens: clickstream funnel analytics as Spark DataFrame transformations.

The library turns a nested web-analytics event export (one row per collected
event, with parameter bags and product lists) into a session fact table and a
family of daily reports: segment funnels, marketing-channel e-commerce,
registration-form progress, product-page performance and data-health checks.

Every operator is a function from DataFrames (and Columns) to a DataFrame,
built from Spark's built-in expressions so Catalyst can prune, push down and
code-generate the whole plan.  Hostnames, date ranges, segment rules and
taxonomies are arguments, not constants baked into the code.
"""

__version__ = "0.1.0"

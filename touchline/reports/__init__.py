"""Business reports built on the marts.

Rates are ratios of sums, never averages of rates, and ``unknown`` groups are retained so that totals reconcile.
Medians are exact. They are computed only on day counts, whose low cardinality keeps Spark's per-task
frequency counts small.
"""

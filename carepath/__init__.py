"""Clinic encounter and revenue analytics on Spark DataFrames.

The package turns raw encounter, billing-account and charge-line tables into
the two reporting extracts (encounters and payments), the priority scoring that
links them, audits of keys and rules, summaries for dashboards, incremental
loads and streaming counters.  Everything is expressed with the DataFrame API
so that Catalyst plans it and executors do the work.
"""

from carepath.rules import Rules

__all__ = ["Rules"]

"""Retail KPI analytics on Spark DataFrames.

Cleans outlet-center operational tables (traffic counters, lease sales, member
receipts, memberships, contacts, web sessions), compares KPIs across reporting
periods, ranks tenants and chains, tracks member cohorts, builds daily KPI
series and fits scenario forecasts for many series at once.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# The few Arrow-based Python stages (forecast fits, trend smoothing) run in
# executor Python workers.  Pickling this package by value ships their code
# with the task, so executors need no separate installation of the package.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

from mallmetrics.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]

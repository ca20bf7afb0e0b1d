"""Composable PySpark jobs for four kinds of data work.

* lending records: declared table rules, integrity checks, cascading changes
  and the desk's reports (``quadrant.operators.integrity``,
  ``quadrant.operators.lending``);
* labour-force survey: sample selection, feature flags and ordinary least
  squares with full inference (``quadrant.operators.survey``,
  ``quadrant.operators.regression``);
* queue analysis of recorded runway logs: first-come-first-served replay on
  c servers, waits, utilization and M/M/c theory
  (``quadrant.operators.queues``, ``quadrant.operators.distributions``);
* gridded daily rainfall turned into clean long tables
  (``quadrant.operators.grids``, ``quadrant.sources.netcdf``).

Every function takes and returns Spark DataFrames or Columns; nothing is
collected to the driver except fixed-size parameters and per-partition
metadata.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside tasks (replays, solvers, the grid reader) travel
# to the executors by value, so the workers need no install of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["runtime"]

"""wattline: Spark jobs for power-market and weather time series.

The package loads landed energy CSV lines and packed weather responses into raw
tables, aligns every feed on a 15-minute UTC grid, builds a wide fact table and
derives reports and regression models from it.  Everything is expressed with the
DataFrame API so that Catalyst plans the work and the same code runs on a laptop
or on a cluster.

Sub-packages:

* ``functions``  column expressions (locale numbers, rounding, Berlin time).
* ``sources``    readers for landed CSV lines, weather responses and the catalog.
* ``operators``  generic time-series operators (dedupe, spine, resample, pivot,
                 checks, keyed writes).
* ``plans``      the energy pipeline composed from the operators.
* ``ml``         training, scoring and attribution with Spark MLlib.
* ``streaming``  incremental pick-up of newly landed inputs.
"""

__all__ = ["functions", "sources", "operators", "plans", "ml", "streaming"]

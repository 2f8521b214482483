"""obsmart: hourly weather observations as Spark jobs.

The library fetches hourly readings for many locations in parallel, conforms
them to a typed fact table, builds location, condition and calendar
dimensions, rolls readings up into daily summaries and checks the results.
Everything is expressed with the DataFrame, SQL and Structured Streaming APIs
so that Catalyst plans the work and it scales out with the cluster.

Subpackages:

* ``functions`` - column expressions (time, geometry, conforming).
* ``sources`` - readers for tables, seed files, JSON hand-offs and landings.
* ``sinks`` - append, overwrite, create and JSON-lines writers.
* ``operators`` - DataFrame -> DataFrame building blocks (rollups, checks,
  dimensions, sketches, spatial and time-series work, merges).
* ``plans`` - end-to-end jobs that read a folder of tables, run operators
  and write their results.
* ``streaming`` - Structured Streaming versions of the ingest and rollup.
"""

__version__ = "0.1.0"

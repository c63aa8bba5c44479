"""lakesteward: keep a lake of report files and its metric warehouse in order, on Spark.

The package is organised by what the code touches:

* ``functions``  column expressions shared by the operators (zones, extensions, sizes, hashes)
* ``sources``    reading and writing tables and lake objects (versioned tables, file moves)
* ``operators``  DataFrame-in, DataFrame-out transforms with no side effects
* ``plans``      jobs that load tables from a warehouse folder and chain the operators
* ``streaming``  Structured Streaming versions of ingestion, inventory, revisions and dedup
"""

__version__ = "0.1.0"

"""Jobs over a warehouse folder: each loads its tables and chains the operators.

A warehouse folder holds one table per name, ``<folder>/<name>.parquet`` (a Parquet file, a
folder of Parquet files, or a versioned table folder written by ``lakesteward.sources.tables``).
Every job takes the folder as an argument; jobs that write put their outputs in a fresh folder
under the session's shared checkpoint directory unless told where to write.
"""

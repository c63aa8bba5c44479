"""The command line runs a read-only query and writes its rows as Parquet."""

import os

from lakesteward.__main__ import QUERIES, main
from lakesteward.plans import governance
from tests.conftest import data


def test_query_command_writes_the_query_rows(spark, scratch):
    out = os.path.join(scratch, "inventory")
    main(["query", "inventory_by_prefix", "--warehouse", data("sf0.01"), "--output", out])
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    want = sorted(map(tuple, governance.inventory_by_prefix(spark, data("sf0.01")).collect()))
    assert got == want


def test_every_cli_query_is_a_function_of_spark_and_folder():
    assert all(callable(f) for f in QUERIES.values())
    assert {"detect_revisions", "inventory_by_prefix", "new_objects"} <= set(QUERIES)

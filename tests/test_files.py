"""Tables, lake files and the jobs with side effects, in scratch folders the tests create."""

import hashlib
import os
from datetime import datetime, timedelta, timezone

import pytest

from lakesteward.plans import governance, ingestion, maintenance
from lakesteward.schemas import LEDGER
from lakesteward.sources import tables
from lakesteward.sources.files import delete_objects, move_objects
from lakesteward.sources.objects import list_files, scan_objects

AS_OF = datetime(2024, 2, 1, tzinfo=timezone.utc)


def write_lake(root, files):
    """Write {name: bytes} under root."""
    for name, content in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(content)


def sha(b):
    return hashlib.sha256(b).hexdigest()


LAKE = {
    "incoming/a.pdf": b"A", "incoming/b.pdf": b"A", "incoming/k.pdf": b"K",
    "incoming/c.PDF": b"C", "incoming/sub/d.pdf": b"D", "incoming/_e.pdf": b"E",
    "incoming/.f.pdf": b"F", "incoming/empty.pdf": b"", "incoming2/x.pdf": b"X",
    "processed/pdfs/2023/01/01/old.pdf": b"O", "README": b"R",
}


def test_listing_and_scan_include_hidden_and_empty_files(spark, scratch):
    root = os.path.join(scratch, "lake")
    write_lake(root, LAKE)
    names = {r.name for r in list_files(spark, root).collect()}
    assert names == set(LAKE)
    scanned = {r.name: (r.size, bytes(r.content)) for r in scan_objects(spark, root, "incoming/").collect()}
    assert set(scanned) == {n for n in LAKE if n.startswith("incoming/")}
    assert scanned["incoming/empty.pdf"] == (0, b"")
    assert scanned["incoming/sub/d.pdf"] == (1, b"D")


def test_versioned_tables_append_replace_and_skip_empty(spark, scratch):
    path = os.path.join(scratch, "t")
    assert tables.read_table(spark, path, LEDGER, missing_ok=True).count() == 0
    with pytest.raises(FileNotFoundError):
        tables.read_table(spark, path)
    one = spark.createDataFrame([("c", "col", "a.pdf", "aa", AS_OF)], LEDGER)
    tables.append_table(one, path, LEDGER)
    tables.append_table(one, path, LEDGER)
    assert tables.read_table(spark, path).count() == 2
    old = tables.read_table(spark, path)
    assert tables.replace_table(old.distinct(), path) is True
    assert tables.read_table(spark, path).count() == 1
    assert tables.replace_table(one.limit(0), path, skip_empty=True) is False
    assert tables.read_table(spark, path).count() == 1


def test_corrupt_ledger_fails_instead_of_reading_empty(spark, scratch):
    path = os.path.join(scratch, "ledger")
    os.makedirs(path)
    # Made-up bytes standing in for a damaged Parquet file.
    with open(os.path.join(path, "part-0.parquet"), "wb") as fh:
        fh.write(b"not parquet")
    with pytest.raises(Exception):
        tables.read_table(spark, path, LEDGER, missing_ok=True).collect()


def test_moves_are_per_file_never_overwrite_and_retry_cleanly(spark, scratch):
    root = os.path.join(scratch, "lake")
    write_lake(root, {"incoming/a.pdf": b"A", "incoming/b.pdf": b"B",
                      "processed/pdfs/2024/02/01/b.pdf": b"other"})
    plan = spark.createDataFrame([("incoming/a.pdf", "processed/pdfs/2024/02/01/a.pdf", False),
                                  ("incoming/b.pdf", "processed/pdfs/2024/02/01/b.pdf", True),
                                  ("incoming/zz.pdf", "processed/pdfs/2024/02/01/zz.pdf", False)],
                                 "src string, dst string, collision boolean")
    first = {r.src: r.status for r in move_objects(plan, root).collect()}
    assert first == {"incoming/a.pdf": "moved", "incoming/b.pdf": "collision",
                     "incoming/zz.pdf": "error"}
    assert open(os.path.join(root, "processed/pdfs/2024/02/01/a.pdf"), "rb").read() == b"A"
    assert not os.path.exists(os.path.join(root, "incoming/a.pdf"))
    assert open(os.path.join(root, "processed/pdfs/2024/02/01/b.pdf"), "rb").read() == b"other"
    again = {r.src: r.status for r in move_objects(plan, root).collect()}
    assert again["incoming/a.pdf"] == "moved"


def test_delete_is_planned_in_dry_run_and_retires_objects_otherwise(spark, scratch):
    root, keep = os.path.join(scratch, "lake"), os.path.join(scratch, "kept")
    write_lake(root, {"snapshots/s1": b"1", "snapshots/s2": b"2", "incoming/x.pdf": b"x"})
    plan = spark.createDataFrame([("snapshots/s1",), ("snapshots/s2",)], "name string")
    assert {r.status for r in delete_objects(plan, root).collect()} == {"planned"}
    assert os.path.exists(os.path.join(root, "snapshots/s1"))
    with pytest.raises(ValueError):
        delete_objects(plan, root, dry_run=False)
    done = {r.name: r.status for r in delete_objects(plan, root, False, keep).collect()}
    assert done == {"snapshots/s1": "deleted", "snapshots/s2": "deleted"}
    assert not os.path.exists(os.path.join(root, "snapshots/s1"))
    assert open(os.path.join(root, "incoming/x.pdf"), "rb").read() == b"x"
    retry = {r.status for r in delete_objects(plan, root, False, keep).collect()}
    assert retry == {"deleted"}


def test_ingestion_records_archives_and_a_rerun_adds_nothing(spark, scratch):
    root, ledger = os.path.join(scratch, "lake"), os.path.join(scratch, "ledger")
    write_lake(root, LAKE)
    known = spark.createDataFrame([("acme_reports", "annual_reports", "k.pdf", sha(b"K"), AS_OF)],
                                  LEDGER)
    tables.append_table(known, ledger, LEDGER)
    new = ingestion.run_ingestion(spark, root, ledger, as_of=AS_OF,
                                  run_dir=os.path.join(scratch, "run1"))
    got = {r.name: r.file_hash for r in new.collect()}
    assert set(got) == {"incoming/a.pdf", "incoming/b.pdf", "incoming/sub/d.pdf",
                        "incoming/_e.pdf", "incoming/.f.pdf", "incoming/empty.pdf"}
    rows = tables.read_table(spark, ledger, LEDGER).collect()
    assert len(rows) == 7
    assert {r.processed_at.replace(tzinfo=timezone.utc) for r in rows if r.company is None} \
        == {AS_OF}
    day = os.path.join(root, "processed/pdfs/2024/02/01")
    # Equal bytes under two names are both new and both archived; known files stay.
    assert sorted(os.listdir(day)) == [".f.pdf", "_e.pdf", "a.pdf", "b.pdf", "d.pdf",
                                       "empty.pdf"]
    assert not os.path.exists(os.path.join(root, "incoming/a.pdf"))
    assert os.path.exists(os.path.join(root, "incoming/k.pdf"))
    assert os.path.exists(os.path.join(root, "incoming/c.PDF"))
    rerun = ingestion.run_ingestion(spark, root, ledger, as_of=AS_OF + timedelta(days=1),
                                    run_dir=os.path.join(scratch, "run2"))
    assert rerun.count() == 0
    assert tables.read_table(spark, ledger).count() == 7


def test_first_ingestion_creates_the_ledger(spark, scratch):
    root, ledger = os.path.join(scratch, "lake"), os.path.join(scratch, "ledger")
    write_lake(root, {"incoming/a.pdf": b"A", "incoming/b.pdf": b"A"})
    new = ingestion.initial_ingestion(spark, root, ledger, as_of=AS_OF,
                                      run_dir=os.path.join(scratch, "run"))
    assert new.count() == 2
    assert tables.read_table(spark, ledger, LEDGER).count() == 2
    with pytest.raises(ValueError):
        ingestion.initial_ingestion(spark, root, ledger)


def _warehouse(spark, root, fiscal_years):
    env = spark.createDataFrame(
        [("h", 2023, 10.0, datetime(2024, 1, 1, tzinfo=timezone.utc), 1, None),
         ("h", 2023, 12.0, datetime(2024, 1, 2, tzinfo=timezone.utc), 2, None),
         ("h", 2023, 12.0, datetime(2024, 1, 2, tzinfo=timezone.utc), 2, None)],
        "Hash string, Year bigint, Carbon_emissions double, processed_at timestamp, "
        "load_seq bigint, last_updated_at timestamp")
    tables.replace_table(env, f"{root}/env_metrics.parquet")
    tables.replace_table(spark.createDataFrame([(y, "h") for y in fiscal_years],
                                               "Year bigint, Hash string"),
                         f"{root}/fiscal_years.parquet")
    tables.replace_table(spark.createDataFrame([("acme", "col", "acme_1.pdf", "h", AS_OF)], LEDGER),
                         f"{root}/hash_ledger.parquet")


def test_maintenance_gate_failure_changes_nothing_and_logs_failed(spark, scratch):
    root = os.path.join(scratch, "wh")
    _warehouse(spark, root, [2020, None])
    before = tables.current_path(f"{root}/env_metrics.parquet")
    log = maintenance.run_maintenance(spark, root, AS_OF, names=("fiscal_years", "env_metrics"))
    row = log.first()
    assert (row.status, row.duplicates_found, row.scd_changes, row.tables_checked) == \
        ("failed", 0, 0, 2)
    assert tables.current_path(f"{root}/env_metrics.parquet") == before


def test_maintenance_dedups_snapshots_and_applies_revisions(spark, scratch):
    root = os.path.join(scratch, "wh")
    _warehouse(spark, root, [2023])
    log = maintenance.run_maintenance(spark, root, AS_OF, names=("fiscal_years", "env_metrics"),
                                      snapshot_root=os.path.join(scratch, "snaps"))
    row = log.first()
    assert (row.status, row.scd_changes, row.scd1_applied, row.snapshots_count) == \
        ("completed", 1, 1, 2)
    env = tables.read_table(spark, f"{root}/env_metrics.parquet")
    assert env.count() == 2
    assert {r.Carbon_emissions for r in env.collect()} == {12.0}
    snap = tables.read_table(spark, os.path.join(scratch, "snaps", "env_metrics_snap_20240201"))
    assert sorted(r.Carbon_emissions for r in snap.collect()) == [10.0, 12.0]
    history = tables.read_table(spark, f"{root}/dim_collection_history.parquet")
    assert history.where("is_current").count() == 1


def test_snapshot_rerun_on_one_day_holds_the_later_content(spark, scratch):
    root = os.path.join(scratch, "wh")
    _warehouse(spark, root, [2023])
    snaps = os.path.join(scratch, "snaps")
    maintenance.snapshot_tables(spark, root, AS_OF, snaps, names=("fiscal_years",))
    tables.append_table(spark.createDataFrame([(2024, "g")], "Year bigint, Hash string"),
                        f"{root}/fiscal_years.parquet")
    out = maintenance.snapshot_tables(spark, root, AS_OF, snaps, names=("fiscal_years",))
    assert out.first().status == "created"
    assert tables.read_table(spark, f"{snaps}/fiscal_years_snap_20240201").count() == 2


def test_compliance_on_empty_and_missing_ledgers(spark, scratch):
    empty = os.path.join(scratch, "empty")
    tables.append_table(spark.createDataFrame([], LEDGER), empty, LEDGER)
    ok = {r.rule: (r.status, r.detail, r.overall_status)
          for r in governance.compliance_from_path(spark, empty).collect()}
    assert ok["REGISTRE_TRAITEMENTS"] == ("OK", "0 entrées", "COMPLIANT")
    bad = governance.compliance_from_path(spark, os.path.join(scratch, "missing")).collect()
    assert {r.overall_status for r in bad} == {"NON_COMPLIANT"}
    assert sum(1 for r in bad if r.status != "OK") == 1


def test_empty_catalog_keeps_the_previous_one(spark, scratch):
    path = os.path.join(scratch, "catalog")
    from lakesteward.schemas import DATA_CATALOG
    row = spark.createDataFrame([("gcs_x", "DATA_LAKE", "gs://b/x/", "GCS_PREFIX", "PUBLIC", 1, 0.0,
                                  0, AS_OF, "d", "o")], DATA_CATALOG)
    tables.replace_table(row, path, DATA_CATALOG, skip_empty=True)
    tables.replace_table(row.limit(0), path, DATA_CATALOG, skip_empty=True)
    assert tables.read_table(spark, path).count() == 1


def test_profile_reports_stored_size_fields_and_change_time(spark, scratch):
    folder = os.path.join(scratch, "wh")
    _warehouse(spark, folder, [2023])
    prof = {r.name: r for r in governance.profile_tables(
        spark, folder, ("env_metrics", "fiscal_years")).collect()}
    assert prof["env_metrics"].row_count == 3 and prof["env_metrics"].schema_fields == 6
    assert prof["env_metrics"].size_mb >= 0 and prof["env_metrics"].modified is not None
    assert prof["fiscal_years"].description == ""


@pytest.mark.parametrize("prefix", ["incoming", "incoming/", "incoming/sub/", "incoming/s",
                                    "processed/pdfs/2023/", "README", "nothing/"])
def test_listing_under_any_prefix_matches_a_name_filter(spark, scratch, prefix):
    root = os.path.join(scratch, "lake")
    write_lake(root, LAKE)
    got = sorted(r.name for r in list_files(spark, root, prefix).collect())
    assert got == sorted(n for n in LAKE if n.startswith(prefix))


def test_governance_deletes_only_when_asked_and_reports_the_lake_before(spark, scratch):
    from lakesteward.schemas import LAKE_MANIFEST
    root, keep = os.path.join(scratch, "lake"), os.path.join(scratch, "kept")
    folder, out = os.path.join(scratch, "wh"), os.path.join(scratch, "gov")
    files = {"incoming/old.pdf": (b"O", AS_OF - timedelta(days=30)),
             "incoming/new.pdf": (b"N", AS_OF - timedelta(days=1)),
             "snapshots/s": (b"S", AS_OF - timedelta(days=31)),
             "processed/pdfs/2023/01/01/r.pdf": (b"R", AS_OF - timedelta(days=100))}
    write_lake(root, {n: c for n, (c, _) in files.items()})
    manifest = spark.createDataFrame([(n, len(c), t, None, c) for n, (c, t) in files.items()],
                                     LAKE_MANIFEST)
    tables.replace_table(manifest, f"{folder}/lake_objects.parquet")
    tables.replace_table(spark.createDataFrame([("c", "col", "o.pdf", sha(b"O"), AS_OF)], LEDGER),
                         f"{folder}/hash_ledger.parquet")
    dry = governance.run_governance(spark, folder, AS_OF, f"{out}-dry",
                                    names=("hash_ledger",)).first()
    assert dry.deleted_objects == 0 and os.path.exists(os.path.join(root, "snapshots/s"))
    row = governance.run_governance(spark, folder, AS_OF, out, dry_run=False, lake_root=root,
                                    retention_root=keep, names=("hash_ledger",)).first()
    assert (row.gcs_objects, row.deleted_objects, row.bq_tables, row.rgpd_status,
            row.catalog_entries) == (4, 2, 1, "COMPLIANT", 4)
    assert not os.path.exists(os.path.join(root, "incoming/old.pdf"))
    assert not os.path.exists(os.path.join(root, "snapshots/s"))
    assert open(os.path.join(keep, "snapshots/s"), "rb").read() == b"S"
    assert os.path.exists(os.path.join(root, "incoming/new.pdf"))
    catalog = tables.read_table(spark, f"{out}/data_catalog")
    assert {r.catalog_id for r in catalog.collect()} == \
        {"gcs_incoming", "gcs_snapshots", "gcs_processed", "bq_hash_ledger"}


def test_summary_logs_failed_when_a_step_fails(spark, scratch):
    folder, out = os.path.join(scratch, "wh"), os.path.join(scratch, "out")
    _warehouse(spark, folder, [2023])
    returned = maintenance.maintenance_summary(spark, folder, AS_OF, out,
                                               names=("fiscal_years", "missing_table")).collect()
    logged = tables.read_table(spark, f"{out}/maintenance_log").collect()
    assert logged == returned and [(r.status, r.tables_checked) for r in logged] == [("failed", 2)]


def test_validation_writes_clean_and_unchanged_quarantined_rows(spark, scratch):
    folder, out = os.path.join(scratch, "wh"), os.path.join(scratch, "val")
    good = "a" * 64
    rows = spark.createDataFrame([(good, 2023, 1.0), ("BAD", 2023, 2.0), (None, None, 3.0)],
                                 "Hash string, Year bigint, v double")
    for name in maintenance.policy.METRIC_TABLES:
        tables.replace_table(rows, f"{folder}/{name}.parquet")
    counts = maintenance.validate_metric_rows(spark, folder, out)
    assert counts.where("table_name = 'env_metrics'").count() == 3
    clean = tables.read_table(spark, f"{out}/clean/env_metrics").collect()
    assert [tuple(r) for r in clean] == [(good, 2023, 1.0)]
    bad = tables.read_table(spark, f"{out}/quarantine/env_metrics")
    assert bad.columns == ["table_name", "reasons", "Hash", "Year", "v"]
    assert sorted(r.v for r in bad.collect()) == [2.0, 3.0]


def test_moves_finish_interrupted_copies_and_refuse_other_bytes_and_outside_names(spark, scratch):
    root = f"{scratch}/lake"
    write_lake(root, {"in/a": b"a", "out/a": b"a", "in/b": b"b", "out/b": b"other", "out/c": b"other", "out/d": b"d"})
    write_lake(scratch, {"outside": b"x"})
    rows = [(f"in/{n}", f"out/{n}", False, sha(n.encode())) for n in "abcd"] + [("../outside", "out/x", False, None)]
    plan = spark.createDataFrame(rows, "src string, dst string, collision boolean, file_hash string")
    got = {r.src: r.status for r in move_objects(plan, root).collect()}
    assert got == {"in/a": "moved", "in/b": "error", "in/c": "error", "in/d": "moved", "../outside": "error"}
    left = {r.name for r in list_files(spark, root).collect()}
    assert left == {"out/a", "in/b", "out/b", "out/c", "out/d"} and os.path.exists(f"{scratch}/outside")


def test_a_stopped_ingestion_is_finished_once(spark, scratch):
    root, ledger, run = f"{scratch}/lake", f"{scratch}/ledger", f"{scratch}/run"
    write_lake(root, {f"incoming/{n}.pdf": n.encode() for n in "abc"})
    ingestion.record_new_files(spark, root, ledger, run, as_of=AS_OF)
    plan = spark.read.parquet(f"{run}/archive_plan/v000001")
    move_objects(plan.filter("src = 'incoming/a.pdf'"), root).collect()
    for _ in range(2):
        got = ingestion.recover_ingestion(spark, root, ledger, run, as_of=AS_OF + timedelta(days=1)).collect()
        assert [(r.status, r.ledger_rows) for r in got] == [("moved", 1)] * 3
    assert {r.name for r in list_files(spark, root).collect()} == {r.dst for r in plan.collect()}


def test_new_tables_are_discovered_as_unknown(spark, scratch):
    for name in ("env_metrics", "draft"):
        tables.replace_table(spark.range(3), f"{scratch}/{name}.parquet")
    got = governance.discover_tables(spark, scratch, {"env_metrics": "text"}).collect()
    assert sorted(map(tuple, got)) == [("draft", 3, 1, "UNKNOWN", ""), ("env_metrics", 3, 1, "PUBLIC", "text")]


def test_file_contents_are_passed_on_in_small_batches(scratch):
    import pyarrow as pa
    from lakesteward.sources import objects
    for i in range(12):
        with open(os.path.join(scratch, f"{i}.pdf"), "wb") as file:
            file.write(bytes([i]) * 2_000_000)
    listing = pa.RecordBatch.from_pydict({"name": [f"{i}.pdf" for i in range(12)], "time_created": [None] * 12})
    batches = list(objects._reader(scratch)(iter([listing])))
    assert [name for batch in batches for name in batch.column("name").to_pylist()] == [f"{i}.pdf" for i in range(12)]
    assert max(batch.nbytes for batch in batches) < 8_000_000

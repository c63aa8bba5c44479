"""Hand-worked cases of the semantics that are easy to get wrong, on rows the tests build."""

import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lakesteward import policy
from lakesteward.operators import governance as gov
from lakesteward.operators import history as hist
from lakesteward.operators import ingest, quality, revisions
from lakesteward.schemas import LAKE_OBJECT, LEDGER, OBJECT_LISTING

AS_OF = datetime(2024, 2, 1, tzinfo=timezone.utc)


def utc(value):
    """A collected timestamp (naive, in the UTC test process) as an aware datetime."""
    return value.replace(tzinfo=timezone.utc) if value is not None else None
ENV = "Hash string, Year bigint, Carbon_emissions double, processed_at timestamp, load_seq bigint"


def ts(days_before=0, seconds=0):
    return AS_OF - timedelta(days=days_before, seconds=seconds)


def lake(spark, rows):
    return spark.createDataFrame([(n, len(c) if c is not None else None, t, c)
                                  for n, c, t in rows], LAKE_OBJECT)


def ledger_of(spark, contents):
    import hashlib
    return spark.createDataFrame([("c_reports", "annual_reports", f"k{i}.pdf",
                                   hashlib.sha256(c).hexdigest(), AS_OF)
                                  for i, c in enumerate(contents)], LEDGER)


def test_copies_in_batch_both_new_and_suffix_is_case_sensitive(spark):
    objects = lake(spark, [("incoming/a.pdf", b"A", AS_OF), ("incoming/b.pdf", b"A", AS_OF),
                           ("incoming/k.pdf", b"K", AS_OF), ("incoming/c.PDF", b"C", AS_OF)])
    fp = ingest.fingerprint_objects(ingest.select_incoming(objects))
    known = ledger_of(spark, [b"K"])
    assert sorted(r.name for r in ingest.new_objects(fp, known).collect()) == \
        ["incoming/a.pdf", "incoming/b.pdf"]
    assert [r.name for r in ingest.new_objects(fp, known, within_batch=True).collect()] == \
        ["incoming/a.pdf"]


def test_missing_ledger_makes_every_pdf_new(spark):
    objects = lake(spark, [("incoming/a.pdf", b"A", AS_OF), ("incoming/x/b.pdf", b"", AS_OF)])
    fp = ingest.fingerprint_objects(ingest.select_incoming(objects))
    empty = spark.createDataFrame([], LEDGER)
    got = {r.name: r.file_hash for r in ingest.new_objects(fp, empty).collect()}
    assert set(got) == {"incoming/a.pdf", "incoming/x/b.pdf"}
    # The empty file hashes as the empty message.
    assert got["incoming/x/b.pdf"] == \
        "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_nested_file_archives_under_its_base_name(spark):
    new = spark.createDataFrame([("incoming/sub/d.pdf", "d.pdf", "ab")],
                                "name string, file_name string, file_hash string")
    listing = spark.createDataFrame([], "name string")
    row = ingest.archive_plan(new, listing, AS_OF).first()
    assert (row.src, row.dst, row.collision) == \
        ("incoming/sub/d.pdf", "processed/pdfs/2024/02/01/d.pdf", False)


def test_archive_collisions_flag_shared_and_taken_destinations(spark):
    new = spark.createDataFrame([("incoming/a/x.pdf", "x.pdf", "1"),
                                 ("incoming/b/x.pdf", "x.pdf", "2"),
                                 ("incoming/y.pdf", "y.pdf", "3"),
                                 ("incoming/z.pdf", "z.pdf", "4")],
                                "name string, file_name string, file_hash string")
    listing = spark.createDataFrame([("processed/pdfs/2024/02/01/y.pdf",)], "name string")
    got = {r.src: r.collision for r in ingest.archive_plan(new, listing, AS_OF).collect()}
    assert got == {"incoming/a/x.pdf": True, "incoming/b/x.pdf": True, "incoming/y.pdf": True,
                   "incoming/z.pdf": False}


def test_null_gate_any_versus_all(spark):
    fy = spark.createDataFrame([(2023,), (None,)], "Year bigint")
    assert quality.check_not_null(fy).first().passed is True
    assert quality.check_not_null_all(fy).first().passed is False
    empty = spark.createDataFrame([], "Year bigint")
    assert quality.check_not_null(empty).first().passed is False
    assert quality.check_not_null_all(empty).first().passed is False


@pytest.mark.parametrize("years,passed", [([2023], True), ([2022], False), ([], False),
                                         ([None, 2024], True)])
def test_freshness_is_by_year(spark, years, passed):
    fy = spark.createDataFrame([(y,) for y in years], "Year bigint")
    row = quality.check_freshness(fy, AS_OF).first()
    assert row.passed is passed
    assert row.matching_rows == sum(1 for y in years if y is not None and y >= 2023)


def test_duplicate_count_by_key_versus_rows_removed(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 3)], "Hash string, v int")
    row = quality.duplicate_report({"t": df}).first()
    assert (row.duplicates_found, row.rows_removed, row.status) == (3, 1, "ok")
    assert quality.dedup_rows(df).count() == 3
    assert quality.dedup_rows(quality.dedup_rows(df)).count() == 3


def env_rows(spark, histories):
    """One key per history; values listed from oldest to newest."""
    rows, seq = [], 0
    for k, values in enumerate(histories):
        for i, v in enumerate(values):
            seq += 1
            rows.append((f"h{k}", 2023, None if v is None else float(v),
                         datetime(2024, 1, 1 + i, tzinfo=timezone.utc), seq))
    return spark.createDataFrame(rows, ENV)


def test_only_the_newest_two_values_decide_a_revision(spark):
    env = env_rows(spark, [[10, 12], [10, 10], [10, -1], [10, -1, 12], [None, 12], [5, 10, 10],
                           [10]])
    got = [(r.Hash, r.new_val, r.old_val) for r in revisions.detect_revisions(env).collect()]
    assert got == [("h0", 12.0, 10.0)]


def test_ties_on_time_are_broken_by_load_sequence(spark):
    t = datetime(2024, 1, 5, tzinfo=timezone.utc)
    env = spark.createDataFrame([("h", 2023, 1.0, t, 1), ("h", 2023, 2.0, t, 2),
                                 ("h", 2023, 9.0, t - timedelta(days=1), 9)], ENV)
    row = revisions.detect_revisions(env).first()
    assert (row.new_val, row.old_val) == (2.0, 1.0)


def test_null_keys_give_no_revision(spark):
    t = datetime(2024, 1, 5, tzinfo=timezone.utc)
    env = spark.createDataFrame([(None, 2023, 1.0, t, 1), (None, 2023, 2.0, t, 2),
                                 ("h", None, 1.0, t, 3), ("h", None, 5.0, t, 4)], ENV)
    assert revisions.detect_revisions(env).count() == 0


def test_type1_overwrites_every_row_of_a_changed_key(spark):
    env = env_rows(spark, [[-1, 10, 12], [3, 3]]).withColumn("last_updated_at",
                                                             F.lit(None).cast("timestamp"))
    changes = revisions.detect_revisions(env)
    assert changes.count() == 1
    out = revisions.scd1_apply(env, changes, AS_OF)
    h0 = out.where("Hash = 'h0'").collect()
    assert [r.Carbon_emissions for r in h0] == [12.0, 12.0, 12.0]
    assert all(utc(r.last_updated_at) == AS_OF for r in h0)
    assert all(r.last_updated_at is None for r in out.where("Hash = 'h1'").collect())
    assert revisions.detect_revisions(out).count() == 0
    again = revisions.scd1_apply(out, revisions.detect_revisions(out), AS_OF)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_rollup_and_two_refreshes(spark):
    tagged = spark.createDataFrame([("col", "x_1.pdf", "ff", "acme"), ("col", "x_2.pdf", "0a", "acme"),
                                    ("col", "y.pdf", "1b", "acme")],
                                   "collection_name string, file_name string, file_hash string, "
                                   "company string")
    rollup = hist.collection_rollup(tagged)
    r = rollup.first()
    assert (r.total_files, r.total_companies, r.last_hash) == (3, 2, "ff")
    t1, t2 = AS_OF, AS_OF + timedelta(days=1)
    history = hist.scd2_refresh(hist.scd2_refresh(hist.empty_history(spark), rollup, t1),
                                rollup, t2)
    rows = sorted(history.collect(), key=lambda x: x.valid_from)
    assert [(utc(x.valid_from), utc(x.valid_to), x.is_current) for x in rows] == \
        [(t1, t2, False), (t2, None, True)]


def test_close_leaves_false_and_null_flags_alone(spark):
    h = spark.createDataFrame([("a", "c", 1, 1, "x", AS_OF, None, True),
                               ("b", "c", 1, 1, "x", AS_OF, None, None),
                               ("d", "c", 1, 1, "x", AS_OF, AS_OF, False)],
                              hist.COLLECTION_HISTORY)
    later = AS_OF + timedelta(hours=1)
    got = {r.collection_name: (utc(r.valid_to), r.is_current)
           for r in hist.scd2_close(h, later).collect()}
    assert got == {"a": (later, False), "b": (None, None), "d": (AS_OF, False)}


def test_merge_keeps_unchanged_and_versions_changed_keys(spark):
    schema = "collection_name string, company string, total_files bigint, total_companies bigint, last_hash string"
    first = spark.createDataFrame([("a", "c", 1, 1, "x"), ("b", "c", 1, 1, "x"), ("gone", "c", 1, 1, "x")], schema)
    second = spark.createDataFrame([("a", "c", 1, 1, "x"), ("b", "c", 2, 1, "y"), ("new", "c", 1, 1, "z")], schema)
    t1, t2 = AS_OF, AS_OF + timedelta(days=1)
    h1 = hist.scd2_refresh(hist.empty_history(spark), first, t1)
    h2 = hist.scd2_merge(h1, second, t2)
    got = sorted((r.collection_name, utc(r.valid_from), utc(r.valid_to), r.is_current)
                 for r in h2.collect())
    assert got == [("a", t1, None, True), ("b", t1, t2, False), ("b", t2, None, True),
                   ("gone", t1, t2, False), ("new", t2, None, True)]
    h3 = hist.scd2_merge(h2, second, t2)
    assert sorted(map(tuple, h3.collect())) == sorted(map(tuple, h2.collect()))
    at = hist.history_as_of(h2, t2)
    assert sorted(r.collection_name for r in at.collect()) == ["a", "b", "new"]


def test_rebuild_history_versions_touch_and_totals_accumulate(spark):
    day = lambda d, h=0: datetime(2024, 1, d, h, tzinfo=timezone.utc)
    ledger = spark.createDataFrame([
        ("acme", "col", "x_1.pdf", "aa", day(1, 5)), ("acme", "col", "x_2.pdf", "ff", day(1, 9)),
        ("acme", "col", "y_1.pdf", "0b", day(3)), ("acme", "col", "z_1.pdf", "01", None)], LEDGER)
    rows = sorted(hist.rebuild_collection_history(ledger).collect(), key=lambda r: r.valid_from)
    assert [(r.total_files, r.total_companies, r.last_hash, utc(r.valid_from), utc(r.valid_to),
             r.is_current) for r in rows] == [(2, 1, "ff", day(2), day(4), False), (3, 2, "ff", day(4), None, True)]


def test_prefix_sizes_round_each_object_and_total_rounds_the_sum(spark):
    listing = spark.createDataFrame([(f"z/{i}", 400, AS_OF) for i in range(100)], OBJECT_LISTING)
    assert gov.inventory_by_prefix(listing).first().size_mb == 0.0
    assert gov.inventory_totals(listing).first().total_size_mb == 0.04


def test_zone_and_extension_come_from_the_whole_name(spark):
    listing = spark.createDataFrame([("README", 1, AS_OF), ("v1.2/readme", 1, AS_OF),
                                     ("a/B.PDF", 1, AS_OF)], OBJECT_LISTING)
    zones = {r.prefix for r in gov.inventory_by_prefix(listing).collect()}
    exts = {r.extension for r in gov.inventory_by_extension(listing).collect()}
    assert zones == {"root", "v1.2", "a"}
    assert exts == {"unknown", "2/readme", "pdf"}


def test_empty_lake_totals(spark):
    listing = spark.createDataFrame([], OBJECT_LISTING)
    row = gov.inventory_totals(listing).first()
    assert (row.total_objects, row.total_size_mb, row.oldest_file, row.newest_file) == \
        (0, 0.0, None, None)


def test_retention_cutoff_is_strict_and_null_times_are_kept(spark):
    listing = spark.createDataFrame([("incoming/at.pdf", 1, ts(7)),
                                     ("incoming/past.pdf", 1, ts(7, 1)),
                                     ("incoming/null.pdf", 1, None),
                                     ("incoming2/x", 1, ts(400))], OBJECT_LISTING)
    rules = gov.retention_rules(spark, AS_OF)
    expired = gov.expired_objects(listing, rules)
    assert [r.name for r in expired.collect()] == ["incoming/past.pdf"]
    summary = {r.prefix: (r.expired_count, r.stale_incoming)
               for r in gov.retention_summary(expired, rules).collect()}
    assert summary == {"incoming": (1, True), "processed/pdfs": (0, False),
                       "processed/excel": (0, False), "snapshots": (0, False)}


def test_classification_is_by_exact_name(spark):
    names = spark.createDataFrame([("env_metrics",), ("hash_ledger",), ("data_catalog",),
                                   ("Env_Metrics",)], "name string")
    got = {r.name: r.classification
           for r in gov.classify_tables(names, gov.policy_frame(spark)).collect()}
    assert got == {"env_metrics": "PUBLIC", "hash_ledger": "INTERNAL", "data_catalog": "UNKNOWN",
                   "Env_Metrics": "UNKNOWN"}


def test_quarantine_reasons(spark):
    good = "a" * 64
    df = spark.createDataFrame([(good, 2023), (good.upper(), 2023), (good + " ", None),
                                (None, None)], "Hash string, Year bigint")
    clean, bad = quality.split_metric_rows(df)
    counts = {(r.table_name, r.reason): r.bad_rows
              for r in quality.validation_counts(bad.selectExpr("'t' AS table_name", "reasons")).collect()}
    assert counts == {("t", "bad_hash"): 2, ("t", "null_year"): 2, ("t", "null_hash"): 1}
    assert clean.count() == 1 and bad.count() == 3


def test_null_profile_counts_sentinels_only_in_numeric_columns(spark):
    df = spark.createDataFrame([("-1", -1.0), (None, None), ("x", 2.0)], "u string, v double")
    got = {r.column_name: (r.total_rows, r.null_rows, r.sentinel_rows)
           for r in quality.metric_null_profile({"t": df}).collect()}
    assert got == {"u": (3, 1, 0), "v": (3, 1, 1)}


def test_revisions_by_metric_counts_sentinel_blocked_keys(spark):
    env = env_rows(spark, [[1, 2], [1, -1], [-1, -1], [3, 3]])
    for m in revisions.METRIC_COLUMNS[1:]:
        env = env.withColumn(m, F.col("Carbon_emissions"))
    got = {r.column_name: (r.changed_keys, r.sentinel_blocked)
           for r in revisions.revisions_by_metric(env).collect()}
    assert set(got.values()) == {(1, 1)}


def test_latest_values_keep_null_and_sentinel_newest_rows(spark):
    env = env_rows(spark, [[1, None], [2, -1], [3]])
    got = {r.Hash: (r.Carbon_emissions, r.revisions)
           for r in revisions.latest_metric_values(env).collect()}
    assert got == {"h0": (None, 2), "h1": (-1.0, 2), "h2": (3.0, 1)}


def test_policy_defaults_are_the_configured_lifecycle(spark):
    assert policy.RETENTION_DAYS == {"incoming": 7, "processed/pdfs": 365,
                                     "processed/excel": 180, "snapshots": 30}


def test_collection_spellings_are_grouped_by_normalised_name(spark):
    from lakesteward.operators.integrity import collection_name_variants
    ledger = spark.createDataFrame([("c", n, "f.pdf", "h", AS_OF) for n in
                                    ["annual", "annual ", "Annual", "annual", "other"]], LEDGER)
    rows = collection_name_variants(ledger).collect()
    assert [(r.collection, r.spellings, r.variants, r.rows) for r in rows] == \
        [("annual", ["Annual", "annual", "annual "], 3, 4)]


def test_hash_variants_are_repaired_only_when_the_fixed_form_is_known(spark):
    from lakesteward.operators.integrity import repairable_metric_hashes
    good = "ab" * 32
    metrics = spark.createDataFrame([(good,), (good.upper(),), (good + " ",), (good.upper(),),
                                     ("CD" * 32,), (None,)], "Hash string")
    known = spark.createDataFrame([(good,)], "file_hash string")
    got = {r.Hash: (r.repaired_hash, r.rows)
           for r in repairable_metric_hashes({"t": metrics}, known).collect()}
    assert got == {good.upper(): (good, 2), good + " ": (good, 1)}


def test_revision_magnitude_flags_order_of_magnitude_jumps(spark):
    env = env_rows(spark, [[10, 120], [10, 12], [10, 0.5], [0, 5], [10, -1], [-5, 60]])
    got = {r.Hash: (r.ratio, r.suspicious) for r in revisions.revision_magnitude(env).collect()}
    assert got == {"h0": (12.0, True), "h1": (1.2, False), "h2": (0.05, True),
                   "h5": (-12.0, True)}


def shuffled_by(df):
    """What the rows of a query are dealt out by, from its plan."""
    return re.findall(r"hashpartitioning\((.*?), \d+\)", df._jdf.queryExecution().executedPlan().toString())


def test_diff_counts_whole_rows_as_multisets(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    after = spark.createDataFrame([(1, "a"), (2, None), (3, "C"), (4, "d")], "k int, v string")
    row = quality.diff_counts(before, after).first()
    assert (row.rows_added, row.rows_removed) == (2, 2)
    same = quality.diff_counts(before, before).first()
    assert (same.rows_added, same.rows_removed) == (0, 0)


def test_diff_tells_nulls_apart_and_shuffles_only_hashes(spark):
    kinds = "a int, b int, v string"
    before = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, None, None)], kinds)
    after = spark.createDataFrame([(None, 1, "x"), (1, None, "x"), (None, None, None)], kinds)
    diff = quality.diff_counts(before, after)
    assert tuple(diff.first()) == (1, 1)
    plan = shuffled_by(diff)
    assert plan and all("_row_a" in by and "v#" not in by for by in plan)


def test_rows_without_match_compare_whole_rows_by_their_hashes(spark):
    kinds = "a int, b int, v string, x double"
    rows = spark.createDataFrame([(1, None, "a", 0.0), (1, None, "a", 0.0), (None, 1, "a", 0.0), (2, 2, None, float("nan")), (3, 3, "", 1.0)], kinds)
    others = spark.createDataFrame([(1, None, "a", -0.0), (2, 2, None, float("nan")), (3, 3, None, 1.0)], kinds.replace("a int", "a long"))
    left = quality.rows_without_match(rows, others)
    assert left.schema == rows.schema and {tuple(r) for r in left.collect()} == {(None, 1, "a", 0.0), (3, 3, "", 1.0)}
    assert quality.rows_without_match(rows, others.drop("v")).count() == 5
    plan = shuffled_by(left.hint("merge").groupBy().count())
    assert all("_row_a" in by and "v#" not in by for by in plan)


def test_catalog_describes_zones_and_tables_in_every_column(spark):
    as_of, changed = datetime(2024, 2, 1, tzinfo=timezone.utc), datetime(2024, 1, 5, tzinfo=timezone.utc)
    zones = spark.createDataFrame([("incoming", 3, 1.5)], "prefix string, object_count long, size_mb double")
    profiled = spark.createDataFrame(
        [("env_metrics", 7, 0.2, 5, changed, "emissions", "PUBLIC"), ("mystery", 0, 0.0, 1, None, None, "UNKNOWN")],
        "name string, row_count long, size_mb double, schema_fields long, modified timestamp, description string, "
        "classification string")
    got = {r[0]: tuple(r)[1:] for r in gov.build_catalog(zones, profiled, as_of)
           .withColumn("last_updated", F.unix_seconds("last_updated")).collect()}
    owner, now = "data_engineering_team", int(as_of.timestamp())
    assert got == {
        "gcs_incoming": ("DATA_LAKE", "gs://report-lake/incoming/", "GCS_PREFIX", "PUBLIC", 3, 1.5, 0, now,
                         "Dossier GCS — incoming", owner),
        "bq_env_metrics": ("DATA_WAREHOUSE", "warehouse.Reports.env_metrics", "BIGQUERY_TABLE", "PUBLIC", 7, 0.2, 5,
                           int(changed.timestamp()), "emissions", owner),
        "bq_mystery": ("DATA_WAREHOUSE", "warehouse.Reports.mystery", "BIGQUERY_TABLE", "UNKNOWN", 0, 0.0, 1, now, "",
                       owner)}

"""Properties on random small inputs, against brute-force Python versions of each rule."""

from datetime import datetime, timedelta, timezone
from unittest.mock import patch

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakesteward.operators import governance as gov
from lakesteward.operators import numbering, revisions
from lakesteward.operators.numbering import skew_safe_row_number
from lakesteward.schemas import OBJECT_LISTING

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
ENV = "Hash string, Year bigint, Carbon_emissions double, processed_at timestamp, load_seq bigint"
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

revision = st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([2022, 2023, None]),
                     st.sampled_from([None, -1.0, 1.0, 2.0, 3.0]), st.integers(0, 3))


def env_frame(spark, picks):
    """Rows with unique load sequences; equal times are frequent on purpose."""
    rows = [(h, y, v, T0 + timedelta(hours=t), i) for i, (h, y, v, t) in enumerate(picks)]
    return spark.createDataFrame(rows, ENV), rows


def newest_first(rows):
    groups = {}
    for r in rows:
        if r[0] is not None and r[1] is not None:
            groups.setdefault((r[0], r[1]), []).append(r)
    return {k: sorted(v, key=lambda r: (r[3], r[4]), reverse=True) for k, v in groups.items()}


@SETTINGS
@given(st.lists(revision, max_size=25))
def test_detect_revisions_matches_brute_force(spark, picks):
    df, rows = env_frame(spark, picks)
    want = set()
    for key, ordered in newest_first(rows).items():
        if len(ordered) >= 2:
            new, old = ordered[0][2], ordered[1][2]
            if new is not None and old is not None and new != old and -1.0 not in (new, old):
                want.add((*key, new, old))
    got = {tuple(r) for r in revisions.detect_revisions(df).collect()}
    assert got == want


@SETTINGS
@given(st.lists(revision, max_size=25))
def test_latest_values_match_brute_force(spark, picks):
    df, rows = env_frame(spark, picks)
    want = {(*k, o[0][2], o[0][4], len(o)) for k, o in newest_first(rows).items()}
    got = {(r.Hash, r.Year, r.Carbon_emissions, r.load_seq, r.revisions)
           for r in revisions.latest_metric_values(df).collect()}
    assert got == want


@SETTINGS
@given(st.lists(revision, max_size=30), st.sampled_from([1, 3, 100]))
def test_balanced_numbering_matches_brute_force(spark, picks, rows_per_slice):
    df, rows = env_frame(spark, picks)
    want = set()
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    for members in groups.values():
        for n, r in enumerate(sorted(members, key=lambda r: (r[3], r[4]), reverse=True), 1):
            want.add((r[4], n))
    with patch.object(numbering, "SLICE", rows_per_slice):
        got = {(r.load_seq, r.rn) for r in skew_safe_row_number(
            df, ["Hash", "Year"], [("processed_at", True), ("load_seq", True)]).collect()}
    assert got == want


names = st.sampled_from(["README", "a/x.pdf", "a/y.PDF", "incoming/sub/z", "v1.2/readme",
                         "b/c.d/e", ".hidden"])


@SETTINGS
@given(st.lists(st.tuples(names, st.one_of(st.none(), st.integers(0, 3_000_000))), max_size=20))
def test_inventories_add_up_to_the_totals(spark, objects):
    listing = spark.createDataFrame([(f"{n}#{i}" if "/" not in n else n.replace("/", f"{i}/", 1),
                                      s, T0) for i, (n, s) in enumerate(objects)], OBJECT_LISTING)
    total = gov.inventory_totals(listing).first()
    by_zone = gov.inventory_by_prefix(listing).collect()
    by_ext = gov.inventory_by_extension(listing).collect()
    assert total.total_objects == len(objects)
    assert sum(r.object_count for r in by_zone) == sum(r.object_count for r in by_ext) \
        == len(objects)
    exact = sum(s or 0 for _, s in objects)
    assert total.total_size_mb == ((exact + 5000) // 10000) / 100

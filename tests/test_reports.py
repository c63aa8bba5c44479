"""Figures in report text, text vectors, workbooks, the daily flow, company ledgers and snapshots."""

import io
import zipfile
from collections import Counter
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakesteward import policy
from lakesteward.operators import figures, vectors
from lakesteward.plans import companies, maintenance, reports, warehouse as wh
from lakesteward.schemas import LEDGER
from lakesteward.sources import tables
from tests.conftest import data

PAGES = "page_id long, file_hash string, page_no int, text string"


def test_figures(spark):
    labels = spark.createDataFrame([("Revenue", "financials", "revenue_m", None), ("Revenue share", "market_split", "revenue_share_pct", "market"),
                                    ("Energy use", "env_metrics", "energy_mwh", None), ("Report length", "fiscal_years", "pages", None)],
                                   "label string, table_name string, column_name string, item_column string")
    pages = spark.createDataFrame([  # made-up report text
        (1, "a", 2, "REVENUE  FY2021:\n1,234.5 MILLION. Energy\nuse FY2020: 2.5 GWh, energy use FY2019: 7 MWh."),
        (2, "a", 1, "Revenue FY2021: 9 billion. Revenue share (North \n America ) FY2021: 34.5 %"),
        (3, "a", 3, "revenue share ( north america) fy2021: Not  Disclosed; Revenue FY2022: 1 million. Revenue FY2022: -2.5 billion."),
        (4, "b", 1, "Prerevenue FY2021: 5 million. Revenue 2021: 5. Revenue FY21: 5. Report length FY2021: 12 pages"),
        (5, "b", 1, None), (6, "b", 2, "  "), (7, "c", 1, "Revenue share FY2020: 3 %")], PAGES)
    got = figures.extract_figures(pages, labels)
    assert {tuple(r) for r in got.collect()} == {
        ("a", "financials", "revenue_m", None, 2021, 1234.5), ("a", "env_metrics", "energy_mwh", None, 2020, 2500.0),
        ("a", "env_metrics", "energy_mwh", None, 2019, 7.0), ("a", "market_split", "revenue_share_pct", "north america", 2021, -1.0),
        ("a", "financials", "revenue_m", None, 2022, -2500.0), ("b", "fiscal_years", "pages", None, 2021, 12.0),
        ("c", "market_split", "revenue_share_pct", None, 2020, 3.0)}
    rows = figures.metric_rows(got, labels)
    assert set(rows) == set(policy.METRIC_TABLES) and rows["brand_lines"].count() == 0
    assert {tuple(r) for r in rows["market_split"].collect()} == {("a", 2021, "north america", -1.0), ("c", 2020, None, 3.0)}


def test_vectors_follow_the_laws_of_the_index(spark, scratch):
    pages = wh.load(spark, data("sf0.01"), "report_pages")
    index = f"{scratch}/index"
    for _ in range(2):
        found = reports.index_report_vectors(spark, data("sf0.01"), index).collect()
        known = {r.file_hash for r in wh.load(spark, data("sf0.01"), "hash_ledger").collect()}
        assert sorted(r.page_id for r in found) == sorted(r.page_id for r in pages.collect() if r.text and r.text.strip() and r.file_hash not in known)
    values, report = np.array([r.vector for r in found]), np.array([r.file_hash for r in found])
    near, same = values @ values.T, report[:, None] == report
    assert np.allclose(near.diagonal(), 1, atol=1e-4)
    assert near[same & ~np.eye(len(found), dtype=bool)].mean() > near[~same].mean() + 0.1
    odd = spark.createDataFrame([("!",), ("a b",), ("A  B",), ("été",)], "text string")
    assert all(abs(np.linalg.norm(r.vector) - 1) < 1e-4 for r in vectors.with_vectors(odd).collect())


def workbook(sheets: dict[str, list[list]]) -> bytes:
    """A workbook with these rows; texts are inline strings, None leaves a cell out."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    link = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def cell(row, column, value):
        at = f'r="{chr(65 + column)}{row}"'
        if isinstance(value, bool):
            return f'<c {at} t="b"><v>{int(value)}</v></c>'
        if isinstance(value, str):
            return f'<c {at} t="inlineStr"><is><t>{value}</t></is></c>'
        return "" if value is None else f"<c {at}><v>{value}</v></c>"

    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{link}"><sheets>{names}</sheets></workbook>')
        links = "".join(f'<Relationship Id="r{i}" Type="x" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{links}</Relationships>")
        for i, rows in enumerate(sheets.values(), 1):
            body = "".join(f'<row r="{n}">' + "".join(cell(n, c, v) for c, v in enumerate(row)) + "</row>" for n, row in enumerate(rows, 1))
            z.writestr(f"xl/worksheets/sheet{i}.xml", f"<worksheet {main}><sheetData>{body}</sheetData></worksheet>")
    return out.getvalue()


@pytest.fixture()
def warehouse(spark, scratch):
    """A writable copy of the smallest metric tables."""
    for name in policy.METRIC_TABLES:
        tables.replace_table(wh.load(spark, data("sf0.001"), name), wh.table_path(scratch, name))
    return scratch


def test_workbooks_are_loaded_once(spark, warehouse, monkeypatch):
    env = [["HASH ", "year", "scope1_t", "comment", "source_page", "load_seq"], ["h1", 2021, 1.5, "x", 3, 7], ["h1", 2021, 1.5, None, 3, None],
           [None, None, None, "only a comment", None, 5], [], ["h2", 2021, "n/a", None, 1, None], ["h3", 2020.5, -1, None, None, None]]
    board = [["Hash", "Year", "ceo_is_chair", "board_size"], ["h1", 2020, True, 9], ["h1", 2020, "yes", 9]]
    years = [["Hash", "fiscal_year_end"], ["h1", "2021-12-31"], ["h1", "31.12.2021"], ["h1", 44000]]
    whole = workbook({"env_metrics": env, "board_metrics": board, "fiscal_years": years, "Notes": [["Hash"], ["h9"]], "financials": [["Hash"]]})
    stamp = datetime(2023, 5, 1, 12, tzinfo=timezone.utc)
    files = spark.createDataFrame([("a.xlsx", stamp, whole), ("b.xlsx", stamp, whole[:200]), ("c.xlsx", stamp, b""), ("d.xlsx", stamp, None)],
                                  "name string, time_created timestamp, content binary")
    before = {n: wh.load(spark, warehouse, n) for n in policy.METRIC_TABLES}
    sizes, last = {n: t.count() for n, t in before.items()}, before["env_metrics"].agg(F.max("load_seq")).first()[0]
    whole_append, calls = reports.carry_out_append, []

    def stops_once(spark, path, *rest):
        whole_append(spark, path, *rest)
        calls.append(path)
        if "board_metrics" in path and len([c for c in calls if c == path]) == 1:
            raise OSError("stopped")

    monkeypatch.setattr(reports, "carry_out_append", stops_once)
    with pytest.raises(RuntimeError):
        reports.load_extracted_metrics(spark, files, warehouse)
    for _ in range(2):  # the first run completes the stopped one, the second has nothing to do
        got = {(r.name, r.table_name): tuple(r)[2:] for r in reports.load_extracted_metrics(spark, files, warehouse).collect()}
        assert len(got) == 32 and {v for k, v in got.items() if k[0] != "a.xlsx"} == {("damaged", 0, 0, 0.0)}
        assert got["a.xlsx", "env_metrics"] == ("loaded", 2, 2, 2 * (2021 + 1.5 + 3))
        assert got["a.xlsx", "board_metrics"] == ("loaded", 1, 1, 2029.0) and got["a.xlsx", "fiscal_years"] == ("loaded", 1, 2, 0.0)
        assert got["a.xlsx", "financials"] == ("loaded", 0, 0, 0.0) and got["a.xlsx", "brand_lines"] == ("absent", 0, 0, 0.0)
        grown = {n: wh.load(spark, warehouse, n).count() - sizes[n] for n in sizes}
        assert {n: g for n, g in grown.items() if g} == {"env_metrics": 2, "board_metrics": 1, "fiscal_years": 1}
    new = wh.load(spark, warehouse, "env_metrics").filter(F.col("load_seq") > last).collect()
    assert sorted(r.load_seq for r in new) == [last + 1, last + 2] and {(r.Hash, r.Year, r.scope1_t, r.energy_mwh) for r in new} == {("h1", 2021, 1.5, None)}
    rejected = tables.read_table(spark, f"{warehouse}/workbook_runs/000001/rejected/env_metrics").collect()
    assert {(r.workbook, r.row, r.reason) for r in rejected} == {("a.xlsx", 6, "scope1_t: n/a"), ("a.xlsx", 7, "Year: 2020.5")}


def put(lake: str, name: str, content: bytes) -> None:
    import os
    os.makedirs(os.path.dirname(f"{lake}/{name}"), exist_ok=True)
    with open(f"{lake}/{name}", "wb") as file:
        file.write(content)


@pytest.mark.parametrize("step", ["index_pages", "carry_out_append", "archive_files"])
def test_daily_flow_completes_after_a_stop(spark, warehouse, monkeypatch, step):
    from hashlib import sha256
    lake, digest = f"{warehouse}/lake", lambda content: sha256(content).hexdigest()
    files = {"incoming/x_a.pdf": b"one", "incoming/sub/x_b.pdf": b"one", "incoming/y.pdf": b"two", "incoming/old.pdf": b"old"}  # made up
    for name, content in files.items():
        put(lake, name, content)
    tables.replace_table(spark.createDataFrame([(None, "c", "old.pdf", digest(b"old"), None)], LEDGER), wh.table_path(warehouse, "hash_ledger"))
    tables.replace_table(wh.load(spark, data("sf0.001"), "figure_labels"), wh.table_path(warehouse, "figure_labels"))
    text = "Scope 1 emissions FY2021: 5 tCO2e. Energy use FY2021: 2 GWh. Volume (gin) FY2020: 3 million cases."
    tables.replace_table(spark.createDataFrame([(1, digest(b"one"), 1, text), (2, digest(b"one"), 2, " "), (3, digest(b"old"), 1, text)], PAGES),
                         wh.table_path(warehouse, "report_pages"))
    sizes = {n: wh.load(spark, warehouse, n).count() for n in policy.METRIC_TABLES}
    whole, calls = getattr(reports, step), []

    def stops_once(*args):
        done = whole(*args)
        calls.append(1)
        if len(calls) == 1:
            raise OSError("stopped")
        return done

    monkeypatch.setattr(reports, step, stops_once)
    with pytest.raises((OSError, RuntimeError)):
        reports.process_new_reports(spark, lake, warehouse)
    got = {tuple(r) for r in reports.process_new_reports(spark, lake, warehouse).collect()}
    assert got == {(digest(b"one"), 2, 1, 2, 3), (digest(b"two"), 1, 0, 0, 0)}
    assert reports.process_new_reports(spark, lake, warehouse).count() == 0
    grown = {n: wh.load(spark, warehouse, n).count() - sizes[n] for n in sizes}
    assert {n: g for n, g in grown.items() if g} == {"env_metrics": 1, "drink_volumes": 1}
    assert Counter(r.file_name for r in wh.load(spark, warehouse, "hash_ledger").collect()) == Counter(["old.pdf", "x_a.pdf", "x_b.pdf", "y.pdf"])
    assert [r.page_id for r in wh.load(spark, warehouse, "report_index").collect()] == [1]
    left = {r.name for r in reports.list_files(spark, lake).collect()}
    assert left == {"incoming/old.pdf", *(f"processed/pdfs/2024/02/01/{n}" for n in ("x_a.pdf", "x_b.pdf", "y.pdf"))}


def test_company_ledgers(spark, scratch):
    lake = f"{scratch}/lake"
    for name, content in {"a_1.pdf": b"1", "a_2.pdf": b"1", "b_1.pdf": b"1", "b_2.pdf": b"2", "c_1.pdf": b"3", "a.pdf": b"4"}.items():  # made up
        put(lake, f"incoming/{name}", content)
    listed = spark.createDataFrame([("a_reports",), ("b_reports",), ("b_reports",), ("d_reports",)], "dataset string")
    known = spark.range(1).select(F.lit("b_reports").alias("company"), F.lit("k").alias("collection_name"), F.lit("b_0.pdf").alias("file_name"),
                                  F.sha2(F.lit("1").cast("binary"), 256).alias("file_hash"), F.lit(None).cast("timestamp").alias("processed_at"))
    tables.replace_table(known, wh.table_path(scratch, "b_reports"), LEDGER)
    run = lambda **more: {tuple(r) for r in companies.run_company_ingestion(spark, lake, listed, scratch, f"{scratch}/history", **more).collect()}
    expected = {("a_reports", 2, 2, 2, 1), ("b_reports", 2, 1, 2, 2), ("d_reports", 0, 0, 0, 0), (None, 2, 0, 0, 0)}
    assert run(run_dir=f"{scratch}/run") == run(run_dir=f"{scratch}/run") == expected
    assert tables.table_exists(wh.table_path(scratch, "d_reports"))
    assert sorted(r.name for r in tables.read_table(spark, f"{scratch}/run/quarantine").collect()) == ["incoming/a.pdf", "incoming/c_1.pdf"]
    assert tables.read_table(spark, f"{scratch}/history").filter("is_current").count() == 3
    assert run() == {("a_reports", 0, 0, 2, 1), ("b_reports", 1, 0, 2, 2), ("d_reports", 0, 0, 0, 0), (None, 2, 0, 0, 0)}


def test_snapshots_are_restored(spark, warehouse):
    shots, names = f"{warehouse}/snapshots", ("env_metrics", "financials", "market_split")
    maintenance.snapshot_tables(spark, warehouse, snapshot_root=shots, names=names[:2], deduplicate=False)
    env = wh.load(spark, warehouse, "env_metrics")
    changed = env.filter("scope1_t > 100").count()
    assert changed
    tables.replace_table(env.withColumn("scope1_t", F.when(F.col("scope1_t") > 100, 0.5).otherwise(F.col("scope1_t"))), wh.table_path(warehouse, "env_metrics"))
    sizes = {n: wh.load(spark, warehouse, n).count() for n in names}
    for reverted in (changed, 0):
        got = {tuple(r) for r in maintenance.restore_snapshots(spark, warehouse, shots, names=names).collect()}
        assert got == {("env_metrics", "restored", sizes["env_metrics"], reverted), ("financials", "restored", sizes["financials"], 0),
                       ("market_split", "missing", sizes["market_split"], 0)}
    back = wh.load(spark, warehouse, "env_metrics")
    assert back.exceptAll(env).count() == 0 == env.exceptAll(back).count()


def test_a_failed_step_gives_a_failed_row(spark, warehouse):
    row = maintenance.maintenance_summary(spark, warehouse, names=[*policy.METRIC_TABLES, "no_such_table"]).first()
    assert (row.status, row.snapshots_count) == ("failed", 8)


def test_repeated_companies_change_nothing_in_the_scorecard(spark):
    from lakesteward.operators.companies import company_scorecard
    frames = wh.load_many(spark, data("sf0.001"), ["companies", "fiscal_years", "env_metrics", "financials", "social_metrics", "board_metrics"])
    listed, years = frames.pop("companies"), frames.pop("fiscal_years")
    assert company_scorecard(listed.union(listed), years, frames).count() == company_scorecard(listed, years, frames).count() > 0

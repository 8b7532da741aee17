"""Loads, reloads, archive scans, price files and CSV exports, each in a fresh folder."""

import csv
import datetime as dt
import io
import tempfile
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendlens import schemas
from spendlens.sources.archives import scan_archives
from spendlens.sources.export import export_csv, read_csv_export
from spendlens.sources.prices import PriceFileError, parse_observations, price_changes, price_history, scan_price_file
from spendlens.sources.raw_store import (
    MissingColumnsError,
    RawStore,
    latest_load_totals,
    latest_full_archives,
    load_changes,
    reload_fiscal_year,
)

from helpers import raw_frame, raw_row
from spendlens.session import is_stored


def _store(spark):
    return RawStore(spark, tempfile.mkdtemp(prefix="spendlens-test-"))


def test_reload_replaces_and_empty_reload_clears(spark):
    store = _store(spark)
    a = [raw_row(contract_transaction_unique_key=f"A{i}", _source_file="FA.zip") for i in range(3)]
    b = [raw_row(contract_transaction_unique_key="B0", _source_file="FB.zip"),
         raw_row(contract_transaction_unique_key="B1", _source_file="FB.zip", product_or_service_code="7110",
                 naics_code="337214")]
    store.load(raw_frame(spark, a + b))
    store.load(raw_frame(spark, a))
    assert store.raw().count() == 4
    assert store.log().count() == 3
    gone = [dict(r, product_or_service_code="7035", naics_code="334111") for r in a]
    store.load(raw_frame(spark, gone))
    assert sorted(r[0] for r in store.raw().select("contract_transaction_unique_key").collect()) == ["B0"]
    log = store.log().filter(F.col("source_file") == "FA.zip").collect()
    assert sorted(r.rows_loaded for r in log) == [0, 3, 3]
    fb = store.log().filter(F.col("source_file") == "FB.zip").first()
    assert (fb.rows_read, fb.rows_loaded) == (2, 1)


def test_full_and_empty_loads_in_turn(spark):
    store = _store(spark)
    full = [raw_row(contract_transaction_unique_key=f"A{i}", _source_file="FA.zip") for i in range(3)]
    empty = [dict(r, product_or_service_code="7035", naics_code="334111") for r in full]
    counts = []
    for rows in (full, empty, full, empty):
        store.load(raw_frame(spark, rows))
        counts.append(store.raw().count())
    assert counts == [3, 0, 3, 0]


def test_only_a_missing_table_counts_as_not_stored(spark, tmp_path):
    assert not is_stored(spark, str(tmp_path / "none"))
    spark.range(3).write.parquet(str(tmp_path / "some"))
    assert is_stored(spark, str(tmp_path / "some"))
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception):
        is_stored(spark, str(tmp_path / "broken"))


def test_missing_columns_fail_without_changes(spark):
    store = _store(spark)
    rows = [raw_row()]
    store.load(raw_frame(spark, rows))
    with pytest.raises(MissingColumnsError, match="naics_code"):
        store.load(raw_frame(spark, rows).drop("naics_code"))
    assert store.raw().count() == 1
    assert store.log().count() == 1


def test_unparsable_amounts_are_skipped_in_the_log(spark):
    store = _store(spark)
    rows = [raw_row(contract_transaction_unique_key="X1", federal_action_obligation="12.50"),
            raw_row(contract_transaction_unique_key="X2", federal_action_obligation="n/a")]
    log = store.load(raw_frame(spark, rows)).first()
    assert (log.rows_loaded, str(log.net_obligation_loaded)) == (2, "12.50")


def test_latest_full_archive_per_agency(spark):
    names = ["FY2024_A97_actions_full_20241109.zip", "FY2024_A97_actions_full_20241210.zip",
             "FY2024_B80_actions_full_20241109.zip", "FY2024_B80_actions_delta_20250101.zip",
             "FY2023_A97_actions_full_20241231.zip"]
    df = spark.createDataFrame([(n,) for n in names], "_source_file string")
    got = sorted(r[0] for r in latest_full_archives(df, 2024).collect())
    assert got == ["FY2024_A97_actions_full_20241210.zip", "FY2024_B80_actions_full_20241109.zip"]


def test_latest_load_totals(spark):
    same_time = dt.datetime(2024, 1, 1)
    log = spark.createDataFrame(
        [("F1", 10, 5, Decimal(100), same_time, 1, "a"), ("F1", 10, 7, Decimal(300), same_time, 3, "c"),
         ("F1", 10, 9, Decimal(900), same_time, 2, "b"), ("F2", 3, 3, Decimal(50), same_time, 1, "a")],
        schemas.LOAD_LOG_SCHEMA)
    files = spark.createDataFrame([("F1",), ("F3",)], "source_file string")
    r = latest_load_totals(log, files).first()
    assert (r.rows_loaded, int(r.net_obligation_loaded)) == (7, 300)
    none = latest_load_totals(log, spark.createDataFrame([("F9",)], "source_file string")).first()
    assert (none.rows_loaded, int(none.net_obligation_loaded)) == (0, 0)


def test_refresh_of_one_year_in_an_existing_table(spark):
    store = _store(spark)
    full, older, other = (f"FY{y}_A1_actions_full_{d}.zip" for y, d in ((2026, 20260901), (2026, 20260801), (2025, 20251101)))
    early = [raw_row(contract_transaction_unique_key="T1", _source_file=full, federal_action_obligation="10.50")]
    rest = [raw_row(contract_transaction_unique_key=f"O{i}", _source_file=name) for i, name in enumerate((older, other))]
    store.load(raw_frame(spark, early + rest), files=[full, older, other, "FY2026_B1_actions_full_20260901.zip"])
    late = early + [raw_row(contract_transaction_unique_key="T2", _source_file=full, federal_action_obligation="x")]
    reload_fiscal_year(store, raw_frame(spark, late + rest), 2026)
    found = {r.source_file: tuple(r)[1:] for r in load_changes(store.log(), 1).collect()}
    assert found == {full: (2, 1, 2, Decimal("10.50"), Decimal("10.50")), older: (1, 1, 1, 100, 100),
                     other: (1, 1, 1, 100, 100), "FY2026_B1_actions_full_20260901.zip": (1, 0, 0, 0, 0)}
    assert (store.raw(1).count(), store.raw().count(), store.last_load()) == (3, 4, 2)


def test_failed_load_leaves_the_table_as_it_was(spark):
    store = _store(spark)
    store.load(raw_frame(spark, [raw_row()]))
    broken = raw_frame(spark, [raw_row(), raw_row(_source_file="NEW.zip")]).withColumn(
        "cage_code", F.when(F.col("_source_file") == "NEW.zip", F.raise_error(F.lit("unreadable archive"))).cast("string"))
    with pytest.raises(Exception, match="unreadable archive"):
        store.load(broken)
    assert (store.raw().count(), store.log().count()) == (1, 1)


def test_price_history_is_replaced_as_a_whole(spark):
    history = price_history(spark, tempfile.mkdtemp(prefix="spendlens-prices-"))
    assert (history.version(), history.read().count()) == (0, 0)
    delivery = lambda *rows: parse_observations(spark.createDataFrame(rows, "series_id string, observation_date string, value string"))
    first = history.replace(delivery(("S", "2020-01-01", "1.0000005"), ("S", "2020-02-01", "2"), ("S", "2020-03-01", "3"),
                                     ("S", "2020-04-01", ".")))
    readers = history.read()
    history.replace(delivery(("S", "2020-01-01", "1.000001"), ("S", "2020-02-01", "2.5"), ("S", "2020-04-01", "4"),
                             ("S", "2020-04-01", "4.0")))
    assert readers.count() == 3
    found = price_changes(history.read(first), history.read()).orderBy("observation_date").collect()
    assert [(r.observation_date.month, r.previous_value, r.index_value, r.change) for r in found] == [
        (1, Decimal("1.000001"), Decimal("1.000001"), "unchanged"), (2, 2, Decimal("2.5"), "revised"),
        (3, 3, None, "removed"), (4, None, 4, "added")]


def _zip(folder, name, header, rows, member="actions.CSV"):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(header)
    w.writerows(rows)
    path = f"{folder}/{name}"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr(member, buf.getvalue())
    return path


def test_archive_scan_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="spendlens-zip-")
    header = list(reversed(schemas.ARCHIVE_COLUMNS)) + ["extra_column"]
    # Made-up description text with a comma, quotes and a line break.
    tricky = 'PARTS, "SPECIAL"\nLINE TWO'
    row = {c: f"v_{c}" for c in header}
    row.update(transaction_description=tricky, naics_code="NA", cage_code="")
    _zip(folder, "FY2024_A1_actions_full_20241109.zip", header, [[row[c] for c in header]])
    stamp = dt.datetime(2024, 11, 9, 12, 0, 0)
    df = scan_archives(spark, [folder], loaded_at=stamp)
    got = df.collect()
    assert len(got) == 1
    r = got[0]
    assert r.transaction_description == tricky
    assert r.naics_code == "NA"
    assert r.cage_code is None
    assert r._source_file == "FY2024_A1_actions_full_20241109.zip"
    assert df.columns == list(schemas.RAW_COLUMNS)


def test_archive_scan_rejects_missing_columns(spark):
    folder = tempfile.mkdtemp(prefix="spendlens-zip-")
    header = [c for c in schemas.ARCHIVE_COLUMNS if c != "action_date"]
    _zip(folder, "bad.zip", header, [["x"] * len(header)])
    with pytest.raises(Exception, match="action_date"):
        scan_archives(spark, [folder]).collect()


def test_price_file_needs_two_columns(spark):
    folder = tempfile.mkdtemp(prefix="spendlens-price-")
    with open(f"{folder}/ok.csv", "w") as fh:
        fh.write("DATE,VALUE\n2020-01-01,101.5\n2020-02-01,.\n")
    with open(f"{folder}/bad.csv", "w") as fh:
        fh.write("DATE,VALUE,EXTRA\n2020-01-01,1,2\n")
    ok = scan_price_file(spark, f"{folder}/ok.csv", "S1").collect()
    assert [(r.series_id, r.observation_date, r.value) for r in ok] == [
        ("S1", "2020-01-01", "101.5"), ("S1", "2020-02-01", ".")]
    with pytest.raises(PriceFileError):
        scan_price_file(spark, f"{folder}/bad.csv", "S2")


def test_csv_export_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="spendlens-csv-")
    # Made-up names with commas, quotes, padding and line breaks.
    rows = [("Aircraft, parts", ' "quoted" ', 1), ("two\nlines", "", 2), (None, "  padded  ", None)]
    df = spark.createDataFrame(rows, "a string, b string, n int")
    assert export_csv(df, f"{folder}/out.csv") == 3
    back = read_csv_export(spark, f"{folder}/out.csv", "a string, b string, n int")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_large_archives_spread_over_writers_keep_all_rows(spark):
    rows = [raw_row(contract_transaction_unique_key=f"K{i}", _source_file="BIG.zip") for i in range(40)]
    rows += [raw_row(contract_transaction_unique_key="S1", _source_file="SMALL.zip")]
    spread = RawStore(spark, tempfile.mkdtemp(prefix="spendlens-test-"), rows_per_writer=7)
    spread.load(raw_frame(spark, rows))
    files = {r.file for r in spread.raw().select(F.input_file_name().alias("file")).collect()}
    assert sum("BIG.zip" in f for f in files) > 1
    assert sorted(r[0] for r in spread.raw().select("contract_transaction_unique_key").collect()) == \
        sorted(r["contract_transaction_unique_key"] for r in rows)
    spread.load(raw_frame(spark, rows[:5]))
    assert spread.raw().filter(F.col("_source_file") == "BIG.zip").count() == 5

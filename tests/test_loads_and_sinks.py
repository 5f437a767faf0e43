"""Curated loads, corrections, incremental merge and sinks."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from carepath import jobs
from carepath.plans import ingest, loads
from carepath.plans.incremental import append_new_rows, arrival_windows, read_grown
from carepath.session import work_dir
from carepath.sources.schemas import CLINIC_GROUP_UPDATES, CLINIC_GROUPS, ENCOUNTERS
from carepath.sources.sinks import CSV_READ, export_csv, read_csv
from support import data_dir


def _fresh(spark, name):
    return f"{work_dir(spark)}/tests/{name}-{uuid.uuid4().hex}"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_corrections_fail_on_same_time(spark):
    groups = spark.createDataFrame([("1", "A", "01_X")], CLINIC_GROUPS)
    t = dt.datetime(2022, 1, 1)
    updates = spark.createDataFrame([("1", "B", None, t, "u1"), ("1", "C", None, t, "u2")],
                                    CLINIC_GROUP_UPDATES)
    with pytest.raises(ingest.CorrectionConflict):
        ingest.apply_clinic_group_updates(groups, updates)


def test_corrections_replace_add_and_are_idempotent(spark):
    groups = spark.createDataFrame([("1", "A", "01_X"), ("1", "A", "01_X"), ("2", "B", None),
                                    ("3", "C", "03_Y"), ("3", "C", "03_Y")], CLINIC_GROUPS)
    updates = spark.createDataFrame([
        ("1", "A2", None, dt.datetime(2022, 1, 1), "u"),
        ("1", "A3", "02_Z", dt.datetime(2022, 2, 1), "u"),
        ("9", "N", "05_Other", dt.datetime(2022, 3, 1), "u")], CLINIC_GROUP_UPDATES)
    once = ingest.apply_clinic_group_updates(groups, updates)
    twice = ingest.apply_clinic_group_updates(once, updates)
    want = [("1", "A3", "02_Z"), ("2", "B", None), ("3", "C", "03_Y"), ("3", "C", "03_Y"),
            ("9", "N", "05_Other")]
    assert _rows(once) == sorted(want, key=repr)
    assert _rows(twice) == _rows(once)


def test_history_versions(spark):
    groups = spark.createDataFrame([("1", "A", "x"), ("1", "B", "x"), ("2", "C", "y")],
                                   CLINIC_GROUPS)
    t1, t2 = dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1)
    updates = spark.createDataFrame([("1", "D", "x", t1, "u"), ("1", "E", None, t2, "u")],
                                    CLINIC_GROUP_UPDATES)
    got = _rows(ingest.clinic_group_history(groups, updates))
    want = sorted([("1", "A", "x", None, t1, False), ("1", "B", "x", None, t1, False),
                   ("1", "D", "x", t1, t2, False), ("1", "E", None, t2, None, True),
                   ("2", "C", "y", None, None, True)], key=repr)
    assert got == want


def test_upsert_resumes_and_matches_one_shot_load(spark):
    folder = data_dir("sf0.001")
    t = jobs._tables(spark, folder)
    root = _fresh(spark, "upsert")
    cut = F.lit("2021-01-01 00:00:00").cast("timestamp_ntz")
    # A first run that stops half way, then the job itself, which resumes.
    first = loads.upsert_encounter_batches(t.encounters.filter(F.col("loaded_at") < cut), root, 12).count()
    result = jobs.upsert_encounter_batches(spark, folder, root)
    want = ingest.curate_encounters(t.encounters).curated
    assert 0 < first < result.count()
    assert _rows(result) == _rows(want.select(*result.columns))
    again = jobs.upsert_encounter_batches(spark, folder, root)
    assert _rows(again) == _rows(result)


def test_upsert_loses_nothing_after_a_stop_within_a_window(spark):
    t = jobs._tables(spark, data_dir("sf0.001"))
    root = _fresh(spark, "upsert")
    cut = F.lit("2022-03-15 00:00:00").cast("timestamp_ntz")
    loads.upsert_encounter_batches(t.encounters.filter(F.col("loaded_at") < cut), root, 12)
    result = loads.upsert_encounter_batches(t.encounters, root, 12)
    want = ingest.curate_encounters(t.encounters).curated
    assert _rows(result) == _rows(want.select(*result.columns))


def test_repeated_corrections_fail(spark):
    at = dt.datetime(2022, 1, 1)
    updates = spark.createDataFrame([("1", "D", "x", at, "u")] * 2, CLINIC_GROUP_UPDATES)
    with pytest.raises(ingest.CorrectionConflict):
        ingest.check_corrections(updates)


def test_a_batch_offered_again_adds_only_what_is_missing(spark):
    path = _fresh(spark, "grown")
    schema = "k long, v string, part int"
    rows = [(1, "a", 0), (None, "b", 0), (2, None, 1)]
    # The first attempt at the batch stopped when part of it was written.
    append_new_rows(spark.createDataFrame(rows[:1], schema), path, ["k", "v"], "part")
    for _ in range(2):
        append_new_rows(spark.createDataFrame(rows, schema), path, ["k", "v"], "part")
        assert _rows(read_grown(spark, path, schema)) == sorted(rows, key=repr)


def test_arrival_windows_cover_every_month(spark):
    def windows(*days, months=3):
        rows = spark.createDataFrame([(dt.datetime.fromisoformat(d),) for d in days], "loaded_at timestamp_ntz")
        return [(str(a.date()), str(b.date())) for a, b in arrival_windows(rows, months)]

    assert windows() == []
    assert windows("2021-12-31") == [("2021-10-01", "2022-01-01")]
    assert windows("2021-11-30", "2022-04-01") == [
        ("2021-10-01", "2022-01-01"), ("2022-01-01", "2022-04-01"), ("2022-04-01", "2022-07-01")]
    assert windows("2021-12-01", "2022-01-01", months=12) == [("2021-01-01", "2022-01-01"), ("2022-01-01", "2023-01-01")]


def test_ingest_encounters_quarantines_and_dedupes(spark):
    t0 = dt.datetime(2021, 1, 1)
    base = (1, 10, t0, "p", "P", "d", "D", "101", "Office", "5", "V", "2", "Completed")
    rows = [base + (dt.datetime(2021, 1, 3),), base + (dt.datetime(2021, 1, 2),),
            base + (dt.datetime(2021, 1, 2),),
            (1, None) + base[2:] + (t0,), (1, 11, None) + base[3:] + (t0,)]
    res = ingest.curate_encounters(spark.createDataFrame(rows, ENCOUNTERS))
    cur = res.curated.collect()
    assert len(cur) == 1 and cur[0]["loaded_at"] == dt.datetime(2021, 1, 2)
    assert sorted(r["reason"] for r in res.quarantine.collect()) == [
        "missing_admit_ts", "missing_encounter_id"]
    report = {r["check"]: r["rows"] for r in res.report.collect()}
    assert report == {"rows_read": 5, "rows_quarantined": 2, "rows_written": 1}


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up values with commas, quotes, padding and a newline.
    values = [("a,b", ' "q" ', "line1\nline2"), ("  pad", "", None)]
    df = spark.createDataFrame(values, "x string, y string, z string")
    path = _fresh(spark, "csv")
    export_csv(df, path)
    back = read_csv(spark, path, df.schema)
    got = sorted(map(tuple, back.collect()), key=repr)
    want = sorted([("a,b", ' "q" ', "line1\nline2"), ("  pad", None, None)], key=repr)
    assert got == want
    assert CSV_READ["multiLine"] == "true"


def test_writers_never_replace_an_existing_folder(spark):
    from carepath.sources.sinks import write_table
    df = spark.createDataFrame([("kept",)], "x string")
    path = _fresh(spark, "kept")
    write_table(df, path)
    other = spark.createDataFrame([("new",)], "x string")
    with pytest.raises(Exception):
        write_table(other, path)
    with pytest.raises(Exception):
        export_csv(other, path)
    assert [r["x"] for r in spark.read.parquet(path).collect()] == ["kept"]


def test_encounter_extract_exports_as_csv(spark):
    folder = data_dir("sf0.001")
    df = jobs.encounter_extract(spark, folder)
    path = _fresh(spark, "extract")
    export_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert back.count() == df.count()


def test_clean_text_files(spark, tmp_path):
    # Made-up typed list lines for the test.
    src = tmp_path / "lines.txt"
    src.write_text(",'12',\"13\"\n  ,  \n'14'\n")
    out = _fresh(spark, "clean")
    from carepath.sources.sinks import clean_text_files
    got = sorted(r["value"] for r in clean_text_files(spark, str(src), out).collect())
    assert got == sorted([",12,13", "  ,  ", "14"])


def test_lookup_csv_reader(spark):
    from carepath.sources.tables import read_lookup_csv
    groups = spark.createDataFrame([(" 10", "A, b", "01_X  "), ("11", None, None)], CLINIC_GROUPS)
    path = _fresh(spark, "lookup")
    export_csv(groups, path)
    assert _rows(read_lookup_csv(spark, path, "clinic_groups")) == _rows(groups)


def test_every_text_file_is_cleaned_into_its_own(spark, tmp_path):
    from carepath.sources.sinks import clean_text_files, current_version, publish
    # Made-up typed list lines for the test.
    files = {"a list.txt": "'1',\"2\"\n\n  3 '\n", "b.txt": "".join(f"'{i}'\n" for i in range(5000)), "empty.txt": ""}
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    (tmp_path / "less").mkdir()
    (tmp_path / "less" / "b.txt").write_text("'b'\n")
    root = _fresh(spark, "cleaned")
    for source, expected in (("in", files), ("less", {"b.txt": "b\n"})):
        publish(spark, root, lambda path, source=source: clean_text_files(spark, str(tmp_path / source), path))
        import pathlib
        found = pathlib.Path(current_version(spark, root).removeprefix("file:"))
        assert {p.name: p.read_text() for p in found.iterdir() if not p.name.startswith((".", "_"))} == {
            name: text.replace("'", "").replace('"', "") for name, text in expected.items()}

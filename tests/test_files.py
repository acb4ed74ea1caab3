"""TSV parsing and snapshots, report folders, JSON round trips."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roadwatch import schemas
from roadwatch.plans import files as jobs
from roadwatch.sources import json_alerts, tsv
from tests.conftest import assert_same_as_sql

CASES = [
    (jobs.tsv_typed_scan, jobs.TSV_TYPED_SCAN_SQL),
    (jobs.invalid_tsv_rows, jobs.INVALID_TSV_ROWS_SQL),
    (jobs.incident_processing, jobs.INCIDENT_PROCESSING_SQL),
    (jobs.batch_analysis_run, jobs.BATCH_ANALYSIS_RUN_SQL),
    (jobs.alert_store_tsv_export, jobs.ALERT_STORE_TSV_EXPORT_SQL),
    (jobs.store_incident_reports, jobs.STORE_INCIDENT_REPORTS_SQL),
    (jobs.alert_log_json_roundtrip, jobs.ALERT_LOG_JSON_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, duck, job, sql):
    assert_same_as_sql(job(spark, folder), duck, sql)


def _lines(spark, lines):
    return spark.createDataFrame([(i, "f.tsv", i + 1, s) for i, s in enumerate(lines)],
                                 "line_id long, file_name string, line_no int, line string")


def test_line_parsing_rules(spark):
    # Made-up export lines with deliberate dirt: bad numbers, short and long rows, stray CRs.
    lines = [
        "uuid\ttype\tsubtype\tstreet\tnearBy\tlocation.x\tlocation.y\tpubMillis\r",
        'u1\tJAM\t\t"Calle A\tNorte"\tD\t-70.5\t-33.4\t1700000000000\r',
        'u2\tJAM\t\t"Pasaje ""El Sauce"""\tD\t1e-3\tNaN\t-5',
        "u3\tJAM\tS\tStreet\tD\tbad\t-33.4\t12.5",
        "u4\tJAM\tS\tStreet\tD\t-70,5",
        "u5\tJAM\tS\t pad \tD\t-70.5\t-33.4\t1\tEXTRA\r",
        "",
        "\r",
        "u6\tJAM\tS\tStreet\tD\t-70.5\t-33.4\t1\r\r",
    ]
    got = {r.line_id: r for r in tsv.parse_lines(_lines(spark, lines)).collect()}
    assert got[0].uuid == "uuid" and got[0].x is None and got[0].pubMillis is None
    assert got[1].street == "Calle A\tNorte" and got[1].subtype is None and got[1].pubMillis == 1700000000000
    assert got[2].street == 'Pasaje "El Sauce"' and got[2].x == 0.001 and got[2].y != got[2].y
    assert got[2].pubMillis == -5
    assert got[3].x is None and got[3].pubMillis is None
    assert got[4].x is None and got[4].y is None and got[4].pubMillis is None
    assert got[5].street == " pad " and got[5].pubMillis == 1
    assert all(v is None for v in list(got[6])[1:])
    assert all(v is None for v in list(got[7])[1:])
    assert got[8].pubMillis is None
    reasons = {r.line_id: r.reason for r in tsv.invalid_lines(_lines(spark, lines)).collect()}
    assert reasons == {0: "x", 3: "x", 4: "x", 6: "uuid", 7: "uuid", 8: "pubMillis"}


def test_snapshot_round_trip(spark):
    # Made-up street names with a quote, padding, a tab and accents.
    rows = [("u1", "JAM", "", 'Av "X"', "Ñuñoa", -70.6, -33.4, 1),
            ("u2", None, None, " pad ", "Maipú", 1.0e-4, None, None),
            ("u3", "HAZARD", "S", "Calle\tNorte", "", -70.5, -33.3, -2)]
    df = spark.createDataFrame(rows, "uuid string, type string, subtype string, street string, nearBy string, "
                                     "x double, y double, pubMillis long")
    out = tempfile.mkdtemp(prefix="snap-") + "/s"
    tsv.write_alert_snapshot(df, out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    text = b"".join(open(os.path.join(out, p), "rb").read() for p in sorted(parts))
    assert text.startswith(b"uuid\ttype\tsubtype\tstreet\tnearBy\tlocation.x\tlocation.y\tpubMillis\r\n")
    assert b'"Av ""X"""' in text and b'"Calle\tNorte"' in text and b"\t pad \t" in text
    back = {r.uuid: r for r in tsv.read_alert_snapshot(spark, out).collect()}
    assert back["u1"].street == 'Av "X"' and back["u1"].subtype is None
    assert back["u2"].street == " pad " and back["u2"].x == 1.0e-4 and back["u2"].y is None
    assert back["u3"].street == "Calle\tNorte" and back["u3"].nearBy is None and back["u3"].pubMillis == -2


def test_report_folders_are_written(spark, folder):
    out = jobs.incident_count_reports(spark, folder)
    assert {r.report for r in out.select("report").distinct().collect()} == {"comuna", "tipo", "comuna_y_tipo", "calle"}
    totals = {r.report: r.t for r in out.groupBy("report").agg(F.sum("total_incidentes").alias("t")).collect()}
    assert len(set(totals.values())) == 1


def test_json_reader_reports_bad_files(spark):
    # Made-up alert files: one readable, one deliberately cut short, one empty.
    root = tempfile.mkdtemp(prefix="json-")
    with open(os.path.join(root, "good.json"), "w", encoding="utf-8") as f:
        f.write('{"seq": 1, "uuid": "a", "nearBy": "Ñuñoa", "location": {"x": 1.0, "y": null}}\n')
        f.write('{"seq": 2, "uuid": "b", "location": null}\n')
    with open(os.path.join(root, "cut.json"), "w", encoding="utf-8") as f:
        f.write('{"seq": 3, "uuid": "c"}\n{"seq": 4, "uu')
    open(os.path.join(root, "empty.json"), "w").close()
    rows = {r.seq: r for r in json_alerts.read_alerts_json(spark, root).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].nearBy == "Ñuñoa" and rows[1].location.x == 1.0 and rows[2].location is None
    bad = {(os.path.basename(r.file), r.problem) for r in json_alerts.unreadable_json_files(spark, root).collect()}
    assert bad == {("cut.json", "unparsable line"), ("empty.json", "empty file")}


def test_json_array_reader_skips_null_elements(spark):
    # Made-up array files; the second is deliberately cut short.
    root = tempfile.mkdtemp(prefix="arr-")
    with open(os.path.join(root, "a.json"), "w", encoding="utf-8") as f:
        f.write('[\n  {"uuid": "a"},\n  null,\n  {"uuid": "b", "location": {"x": 1, "y": 2}}\n]')
    with open(os.path.join(root, "b.json"), "w", encoding="utf-8") as f:
        f.write('[{"uuid": "c"}, ')
    open(os.path.join(root, "c.json"), "w").close()
    got = sorted((r.position, r.uuid) for r in json_alerts.read_json_array(spark, root).collect())
    assert got == [(0, "a"), (2, "b")]
    bad = sorted(os.path.basename(r.file) for r in json_alerts.unreadable_array_files(spark, root).collect())
    assert bad == ["b.json", "c.json"]


def test_publish_replaces_the_catalog_table(spark, folder):
    first = jobs.publish_incident_dataset(spark, folder).count()
    again = jobs.publish_incident_dataset(spark, folder)
    assert again.count() == first
    assert spark.table("hazards").count() == first


def test_raw_tsv_mode_splits_plainly(spark):
    # Made-up TSV file with an extra field, a quoted tab and a short row.
    root = tempfile.mkdtemp(prefix="raw-")
    with open(os.path.join(root, "a.tsv"), "w", encoding="utf-8") as f:
        f.write("uuid\ttype\tsubtype\tstreet\tnearBy\tlocation.x\tlocation.y\tpubMillis\r\n")
        f.write("u1\tJAM\t\tCalle\tD\t-70.5\t-33.4\t17\textra\r\n")
        f.write('u2\tJAM\t\t"A\tB"\tD\t-70.5\t-33.4\t17\r\n')
        f.write("u3\tJAM\n")
    rows = {r.uuid: r for r in tsv.read_alert_tsv(spark, root, mode="raw").collect()}
    assert rows["uuid"].x is None and rows["u1"].pubMillis == 17 and rows["u1"].subtype is None
    assert rows["u2"].street == '"A' and rows["u2"].x is None
    assert rows["u3"].type == "JAM" and rows["u3"].x is None
    with pytest.raises(ValueError):
        tsv.read_alert_tsv(spark, root, mode="other")


def test_array_files_have_a_line_per_element(spark, tmp_path):
    # Made-up alerts; the third row is a null element, and one file is damaged on purpose.
    rows = [(k, k % 2, None if k == 2 else f"u{k}\n]") for k in range(9, -1, -1)]
    log = spark.createDataFrame(rows, "seq long, crawl_round long, uuid string")
    log = log.select("seq", "crawl_round", *[F.col("uuid") if f.name == "uuid" else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.ALERT])
    path = str(tmp_path / "files")
    json_alerts.write_array_files(log, path)
    (even,), (odd,) = (list((tmp_path / "files" / f"crawl_round={k}").glob("*.txt")) for k in (0, 1))
    assert [e and e["uuid"] for e in json.loads(even.read_text())] == ["u0\n]", None, "u4\n]", "u6\n]", "u8\n]"]
    assert len(even.read_text().splitlines()) == 5
    assert json_alerts.broken_array_files(spark, path).count() == 0

    damaged = tmp_path / "damaged" / "crawl_round=1"
    damaged.mkdir(parents=True)
    (damaged / "part.txt").write_text("\n".join(odd.read_text().splitlines()[:-1]))
    (tmp_path / "damaged" / "crawl_round=0").mkdir()
    (tmp_path / "damaged" / "crawl_round=0" / "part.txt").write_text(even.read_text())
    found = json_alerts.array_elements(spark, str(tmp_path / "damaged")).orderBy("crawl_round", "position").collect()
    assert [(r.crawl_round, r.uuid, r.rejected) for r in found] == [
        (0, "u0\n]", False), (0, None, True), (0, "u4\n]", False), (0, "u6\n]", False), (0, "u8\n]", False), (1, None, False)]
    assert found[-1].position is None and json_alerts.broken_array_files(spark, str(tmp_path / "damaged")).count() == 1

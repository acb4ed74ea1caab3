"""The export brought up to date: differences, rewritten files only, and no mix for readers."""

from __future__ import annotations

from roadwatch.plans import exports as jobs
from tests.conftest import assert_same_as_sql, rows_of


def test_matches_sql_and_a_second_sync_finds_nothing(spark, folder, duck):
    assert_same_as_sql(jobs.store_export_sync(spark, folder), duck, jobs.STORE_EXPORT_SYNC_SQL)
    assert jobs.store_export_sync(spark, folder, resume=True).count() == 0
    uuids = duck.execute("SELECT count(DISTINCT uuid) FROM stored_alerts").fetchone()[0]
    shown = jobs.current_export(spark).where("line NOT LIKE 'uuid\t%' AND line NOT LIKE '\t%' AND trim(BOTH '\r' FROM line) <> ''")
    assert shown.count() == uuids


def test_only_changed_files_are_written(spark, tmp_path):
    # Made-up export of three files and a store that differs in some alerts.
    lines = [(1, "one", 1, "uuid\ttype\r"), (2, "one", 2, "a\tJAM\t\t\t\t1.0\t2\t5.0\r"), (3, "two", 1, "b\tJAM\t\t\t\t1\t2\t5"),
             (4, "two", 2, 'c\t"J""A\tM"\t\t\t\t1\t2\t5'), (5, "two", 3, "b\tJAM\t\t\t\t1\t2\t5"), (6, "three", 1, "gone\tJAM"), (7, "one", 3, "")]
    path = str(tmp_path / "lines")
    spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string").write.parquet(path)
    row = "named_struct('x', 1D, 'y', 2D)"
    store = spark.sql(f"""SELECT uuid, type, '' AS subtype, string(null) AS street, '' AS nearBy, {row} AS location, 5L AS pubMillis,
        timestamp_seconds(at) AS stored_at, uuid AS _id
        FROM VALUES ('a', 'JAM', 1), ('a', 'LATER', 2), ('b', 'JAM', 1), ('c', 'J"A\tM', 1), ('new\nline', 'x"y', 1) AS t(uuid, type, at)""")
    files = spark.createDataFrame([(n, path) for n in ("one", "two", "three")], "file_name string, source string")
    found = jobs.sync_export(files, store, str(tmp_path / "out"))
    assert rows_of(found.collect()) == rows_of([("b", "change", 2), ("gone", "remove", 1), ("new\nline", "add", 0)])
    after = spark.read.parquet(str(tmp_path / "out/files"))
    assert [r.file_name for r in after.where(after.source == path).collect()] == ["one"]
    assert after.where("file_name = 'three'").count() == 0
    assert jobs.lines_of(after).where("file_name = 'two'").count() == 2
    assert jobs.lines_of(files).count() == len(lines)
    assert jobs.sync_export(after, store, str(tmp_path / "again")).count() == 0
    assert spark.read.parquet(str(tmp_path / "again/lines")).count() == 0


def test_an_emptied_store_empties_the_export(spark, folder, tmp_path):
    from roadwatch.sources import tables
    path = tables.table_path(folder, "tsv_lines")
    files = tables.tsv_lines(spark, folder).select("file_name").distinct().selectExpr("file_name", f"'{path}' AS source")
    none = tables.stored_alerts(spark, folder).where("false")
    jobs.sync_export(files, none, str(tmp_path / "out"))
    assert jobs.sync_export(spark.read.parquet(str(tmp_path / "out/files")), none, str(tmp_path / "again")).count() == 0
    assert jobs.sync_export(files.limit(0), none, str(tmp_path / "none")).count() == 0

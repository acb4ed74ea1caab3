"""The crawler's indented array files, written and read by many tasks."""

from __future__ import annotations

import glob
import json

import pytest

from roadwatch import schemas
from roadwatch.sources import crawl_files
from tests.conftest import rows_of

# Made-up alerts whose texts look like the borders between elements.
ALERTS = [
    {"uuid": "a", "type": "JAM", "subtype": "", "street": "Ñuñoa \\ \"x\"\n    }", "nearBy": "},\n    {", "location": {"x": -70.5, "y": None}, "pubMillis": 5},
    None,
    None,
    {"uuid": None, "type": None, "subtype": None, "street": "]", "nearBy": "[null]", "location": None, "pubMillis": None},
    {"uuid": "b", "type": "null,", "subtype": "\t", "street": " ", "nearBy": "{}", "location": {"x": None, "y": None}, "pubMillis": -1},
    None,
]


@pytest.fixture
def small_splits(spark):
    """Makes Spark read small files with many tasks."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _read(spark, path):
    return [(r.position, None if r.rejected else {k: v for k, v in r.asDict(True).items() if k not in ("file", "position", "rejected")})
            for r in crawl_files.saved_elements(spark, str(path)).orderBy("file", "position").collect()]


@pytest.mark.parametrize("alerts", [ALERTS * 7, ALERTS[:1], [None], [None] * 40, ALERTS[::-1], []])
def test_reads_what_a_json_writer_saved(spark, tmp_path, small_splits, alerts):
    (tmp_path / "saved.json").write_text(json.dumps(alerts, indent=4, ensure_ascii=False), encoding="utf-8")
    assert _read(spark, tmp_path) == list(enumerate(alerts))
    assert crawl_files.unreadable_saved_files(spark, str(tmp_path)).count() == 0


def test_writes_what_a_json_writer_would(spark, tmp_path):
    log = spark.createDataFrame([(k, *(a or dict.fromkeys(schemas.ALERT.fieldNames())).values()) for k, a in enumerate(ALERTS)],
                                "seq long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.ALERT.fields))
    crawl_files.write_saved_array(log.repartition(3), str(tmp_path / "out"))
    file, = glob.glob(f"{tmp_path}/out/part-*")
    assert open(file, encoding="utf-8").read() == json.dumps(ALERTS, indent=4, ensure_ascii=False) + "\n"


@pytest.mark.parametrize("alerts", [ALERTS * 3, ALERTS[::-1] * 3])
def test_a_large_array_is_written_by_many_tasks(spark, tmp_path, small_splits, monkeypatch, alerts):
    monkeypatch.setattr(crawl_files, "PART_ROWS", 4)
    log = spark.createDataFrame([(k, *(a or dict.fromkeys(schemas.ALERT.fieldNames())).values()) for k, a in enumerate(alerts)],
                                "seq long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.ALERT.fields))
    crawl_files.write_saved_array(log.repartition(3), str(tmp_path / "out"))
    parts = sorted(glob.glob(f"{tmp_path}/out/part-*"))
    texts = [open(part, encoding="utf-8").read() for part in parts]
    assert "".join(texts) == json.dumps(alerts, indent=4, ensure_ascii=False) + "\n"
    assert len(parts) > 3 and max(text.count("\n    null") + text.count("\n    }") for text in texts) < len(alerts) / 2
    assert _read(spark, tmp_path / "out") == list(enumerate(alerts))
    assert crawl_files.unreadable_saved_files(spark, str(tmp_path / "out")).count() == 0


def test_broken_files_count_as_empty_and_are_reported(spark, tmp_path, small_splits):
    good = json.dumps(ALERTS, indent=4)
    broken = {"cut": good[:-2], "cut-in-element": good[:200], "headless": good[2:], "no-comma": good.replace("null,\n", "null\n", 1),
              "twice": good + good, "text": "not an array", "empty": "", "bad-member": good.replace('"type"', "type", 1)}
    for name, text in {"good": good, **broken}.items():
        (tmp_path / f"{name}.json").write_text(text)
    reported = {r.file.rsplit("/", 1)[1][:-5] for r in crawl_files.unreadable_saved_files(spark, str(tmp_path)).collect()}
    assert reported == set(broken)
    assert _read(spark, tmp_path) == list(enumerate(ALERTS))
    missing = str(tmp_path / "missing")
    assert crawl_files.saved_elements(spark, missing).count() == 0
    assert rows_of(crawl_files.unreadable_saved_files(spark, missing).collect()) == [(missing, "missing")]

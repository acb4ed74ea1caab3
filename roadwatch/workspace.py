"""Shared folders for job outputs, checkpoints and stream state.

Every executor must reach the same folder, so the root is the one the
session names in ``spark.checkpoint.dir``.

Jobs never delete anything: each run writes into a new folder.  Once all
parts of a run are written it is published, and readers take the newest
published run, so a failed run never replaces what they see.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Layout version of stream state; a change of layout starts new state folders
# instead of resuming ones it cannot read.
STATE_VERSION = 3
SUCCESS_MARKER = "_SUCCESS"
PUBLISHED_MARKER = "_PUBLISHED"


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder; an error says how to set it where it is missing."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    context = spark.sparkContext
    if not root and context.getCheckpointDir():
        # setCheckpointDir adds a folder of its own for every session.
        root = context.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_id() -> str:
    """A sortable, unique name for one run of a job."""
    now = time.time()
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(now)) + f"{int(now % 1 * 1e6):06d}-" + uuid.uuid4().hex[:8]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run has used, under ``<root>/roadwatch/<job>/``."""
    return f"{shared_root(spark)}/roadwatch/{job}/{run_id()}"


def publish(spark: SparkSession, run_dir: str) -> None:
    """Make a finished run the one that ``current_run`` returns."""
    _write_text(spark, f"{run_dir}/{PUBLISHED_MARKER}", "")


def current_run(spark: SparkSession, job: str) -> str | None:
    """Folder of the newest published run of ``job``, or None before the first."""
    base = f"{shared_root(spark)}/roadwatch/{job}"
    for name in reversed(list_children(spark, base)):
        if exists(spark, f"{base}/{name}/{PUBLISHED_MARKER}"):
            return f"{base}/{name}"
    return None


def stream_dir(spark: SparkSession, job: str, source: str, *fixed: str) -> str:
    """State folder of a stream job reading ``source``.

    Restarting the same job on the same source resumes from this folder; new
    files are what the stream waits for.  A stream reads each file once, so if one
    seen before has changed or is gone, the job starts afresh in a new folder.  So
    it does if anything changes at the ``fixed`` paths, which it reads only at its start.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    base = f"{shared_root(spark)}/roadwatch/streams/v{STATE_VERSION}/{job}-{tag}"
    now = {"source": file_versions(spark, source), "fixed": {k: v for path in fixed for k, v in file_versions(spark, path).items()}}
    seen, state = None, None
    for name in list_children(spark, base)[-1:]:
        state = f"{base}/{name}"
        for record in [path for path, _ in list_files(spark, f"{state}/inputs", ".json")][-1:]:
            seen = json.loads(_read_text(spark, record))
    if seen is None or seen["fixed"] != now["fixed"] or any(now["source"].get(path) != version for path, version in seen["source"].items()):
        state = f"{base}/{run_id()}"
    _write_text(spark, f"{state}/inputs/{run_id()}.json", json.dumps(now))
    return state


def file_versions(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Size and modification time of every data file at or below ``path``; markers that writers add don't count."""
    fs, hpath = _fs(spark, path)
    found, files = {}, fs.listFiles(hpath, True) if fs.exists(hpath) else None
    while files is not None and files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found[status.getPath().toString()] = [int(status.getLen()), int(status.getModificationTime())]
    return found


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value) -> None:
    """Write a small value into a new file."""
    _write_text(spark, path, json.dumps(value))


def read_json(spark: SparkSession, path: str):
    return json.loads(_read_text(spark, path))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` finished (its success marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[tuple[str, int]]:
    """(path, length) of the files directly under ``path`` whose name ends with ``suffix``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if st.isFile() and name.endswith(suffix) and not name.startswith(("_", ".")):
            out.append((st.getPath().toString(), int(st.getLen())))
    return sorted(out)


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` into a new shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks in flight.
    Spark also knows the size of the files, so that it broadcasts the table
    in later joins only when it really is small.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df):
    """``df.checkpoint()`` into the session's shared folder (resolved first), cutting lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint()

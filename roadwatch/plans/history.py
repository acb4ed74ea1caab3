"""The lasting history of alerts, kept in the workspace and extended by every load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch import schemas, workspace
from roadwatch.operators import history
from roadwatch.sources import tables

COLUMNS = ["uuid", "version", *history.CONTENT, "sightings", "valid_from", "valid_to"]
SCHEMA = ", ".join(["uuid string, version long", *[f"{c} {schemas.ALERT[c].dataType.simpleString()}" for c in history.CONTENT],
                    "sightings long, valid_from timestamp, last_seq long, valid_to timestamp, ended boolean"])


def _versions(spark: SparkSession, run: str, ended: bool) -> DataFrame:
    """The ended or the latest versions that a run wrote."""
    return spark.read.schema(SCHEMA).parquet(f"{run}/versions").where(F.col("ended") == ended)


def extend_history(spark: SparkSession, log: DataFrame, job: str, resume: bool = True) -> DataFrame:
    """Take new rows of ``log`` into the history that ``job`` keeps; returns the whole history.

    Rows up to the last ``seq`` taken in are skipped, so a repeated load changes
    nothing.  Ended versions are written once and stay where they are; only
    the latest version of each alert is written anew.
    """
    last = workspace.current_run(spark, job) if resume else None
    state = workspace.read_json(spark, f"{last}/state.json") if last else {"taken": None, "ended": []}
    new = log if state["taken"] is None else log.where(F.col("seq") > state["taken"])
    taken = new.agg(F.max("seq")).first()[0]
    if last is None or taken is not None:
        out = workspace.new_run_dir(spark, job)
        latest = _versions(spark, last, ended=False) if last else None
        history.extended(latest, new).write.partitionBy("ended").parquet(f"{out}/versions")
        state = {"taken": state["taken"] if taken is None else taken, "ended": [*state["ended"], *([last] if last else [])]}
        workspace.write_json(spark, f"{out}/state.json", state)
        workspace.publish(spark, out)
        last = out
    whole = _versions(spark, last, ended=False)
    for run in [*state["ended"], last]:
        whole = whole.unionByName(_versions(spark, run, ended=True))
    return whole.select(*COLUMNS)


def alert_change_history(spark: SparkSession, folder: str, resume: bool = False) -> DataFrame:
    """What each landed alert said and when it changed; with ``resume`` new rows extend the kept history."""
    return extend_history(spark, tables.alert_log(spark, folder), "alert_change_history", resume)


ALERT_CHANGE_HISTORY_SQL = """
WITH r AS (
  SELECT *, CASE WHEN lag(seq) OVER w IS NOT NULL AND row(type, subtype, street, nearBy, location.x, location.y, pubMillis)
                      IS NOT DISTINCT FROM lag(row(type, subtype, street, nearBy, location.x, location.y, pubMillis)) OVER w THEN 0 ELSE 1 END AS step
  FROM alert_log WHERE uuid <> '' WINDOW w AS (PARTITION BY uuid ORDER BY seq)
), v AS (
  SELECT *, CAST(sum(step) OVER (PARTITION BY uuid ORDER BY seq) AS BIGINT) AS version FROM r
)
SELECT uuid, version, first(type ORDER BY seq) AS type, first(subtype ORDER BY seq) AS subtype, first(street ORDER BY seq) AS street,
       first(nearBy ORDER BY seq) AS nearBy, first(location ORDER BY seq) AS location, first(pubMillis ORDER BY seq) AS pubMillis,
       count(*) AS sightings, first(landed_at ORDER BY seq) AS valid_from,
       lead(first(landed_at ORDER BY seq)) OVER (PARTITION BY uuid ORDER BY version) AS valid_to
FROM v GROUP BY uuid, version
"""

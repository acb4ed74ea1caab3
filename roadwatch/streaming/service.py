"""The whole alert service as one stream: feed responses in, store, export and incident reports kept current.

Every batch costs what it brings, not what is stored.  New alerts are added to the
store; the export gets their lines as further files; the four reports are the
previous ones plus the incidents that are new.  Once all of it is written, the batch
publishes a folder with the reports and a list of the files that make up the
export, so readers see the state after some batch and never a mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch import schemas, workspace
from roadwatch.config import REPORT_FOLDERS, TSV_HEADER
from roadwatch.functions.alerts import empty_to_null, flat_columns, has_uuid
from roadwatch.operators import feed, reports
from roadwatch.operators.dedup import first_per_key, store_duplicate_cleanup
from roadwatch.operators.incidents import place_second_incidents
from roadwatch.operators.store import ALERT_COLUMNS
from roadwatch.sources import tables, tsv
from roadwatch.streaming.jobs import kept, run_stream
from roadwatch.streaming.ledger import BatchLedger

JOB = "live_incident_reports"
EXPORT_LIST = "export_files.json"
PLACE = ["x_norm", "y_norm", "timestamp"]
STORE = T.StructType(schemas.ALERT.fields)
PLACES = "x_norm double, y_norm double, timestamp bigint"
REPORTS = f"report string, comuna string, tipo_incidente string, calle string, {reports.TOTAL} bigint"


def _incidents(alerts: DataFrame, order: str) -> DataFrame:
    """The first alert per place and second, in the order of the column ``order``."""
    flat = alerts.select(order, "uuid", *[empty_to_null(c).alias(c) for c in ("subtype", "street", "nearBy")],
                         F.col("location.x").alias("x"), F.col("location.y").alias("y"), "pubMillis")
    return place_second_incidents(flat.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("pubMillis").isNotNull()), order)


def _unseen(rows: DataFrame, seen: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys are not in ``seen``; only what ``seen`` shares with them is moved on.  NaN equals NaN."""
    shared = seen.join(rows.select(*keys), keys, "left_semi")
    return rows.join(shared, keys, "left_anti")


def _added(before: DataFrame, more: DataFrame) -> DataFrame:
    keys = before.columns[:-1]
    return before.unionByName(more).groupBy(*keys).agg(F.sum(reports.TOTAL).alias(reports.TOTAL))


def run_live_reports(spark: SparkSession, folder: str, state_dir: str, max_files: int | None = None,
                     every_s: int | None = None, compact_every: int = 20) -> DataFrame:
    """Take in ``feed_responses`` as they land, on top of ``stored_alerts``; returns the current reports.

    Responses land in ``response_id`` order; of alerts with one uuid the first is
    stored, and of those with one place and second the first is an incident.
    Rejected alerts are kept with the reason under ``rejects``.
    """
    store = BatchLedger(spark, f"{state_dir}/store", compact_every=compact_every)
    places = BatchLedger(spark, f"{state_dir}/places", compact_every=compact_every)
    export = BatchLedger(spark, f"{state_dir}/export", fmt="csv")
    totals = BatchLedger(spark, f"{state_dir}/totals")
    rejects = BatchLedger(spark, f"{state_dir}/rejects")

    def take(alerts: DataFrame, order: str, step: int) -> None:
        """Store new alerts as the given step, and bring export and reports up to it."""
        before = totals.read_batch(step - 1, REPORTS) if step else spark.createDataFrame([], REPORTS)
        store.write(_unseen(alerts, store.read(STORE, before=step), ["uuid"]).select(order, *ALERT_COLUMNS), step)
        new = store.read_batch(step, T.StructType([alerts.schema[order], *STORE.fields]))
        export.write(new.select(*flat_columns()).toDF(*TSV_HEADER), step, header=True, lineSep="\r\n", **tsv.TSV_OPTIONS)
        found = _incidents(new, order)
        fresh = workspace.checkpoint(_unseen(found, places.read(PLACES, before=step), PLACE))
        totals.write(_added(before, reports.all_reports(fresh)), step)
        places.write(fresh.select(*PLACE), step)
        publish(step)

    def publish(step: int) -> None:
        out = workspace.new_run_dir(spark, JOB)
        current = totals.read_batch(step, REPORTS).persist()
        for name, report in REPORT_FOLDERS.items():
            tsv.write_headerless(reports.report_rows(current, name), f"{out}/{report}")
        current.unpersist()
        workspace.write_json(spark, f"{out}/{EXPORT_LIST}", export.paths(before=step + 1))
        workspace.publish(spark, out)

    def per_batch(responses: DataFrame, batch_id: int) -> None:
        rejects.write(feed.rejected_alerts(responses), batch_id)
        alerts = feed.conformed_alerts(responses).where(has_uuid())
        alerts = alerts.withColumn("place", F.struct("response_id", "position"))
        take(first_per_key(alerts, ["uuid"], ["place"]).select("place", *ALERT_COLUMNS), "place", batch_id + 1)
        store.maybe_compact(batch_id + 1, STORE)
        places.maybe_compact(batch_id + 1, PLACES)

    if totals.committed(0) is None:  # step 0 is the store as it was before the stream
        start = store_duplicate_cleanup(tables.stored_alerts(spark, folder).where(has_uuid()))
        take(start.withColumn("place", F.struct("stored_at", "_id")).select("place", *ALERT_COLUMNS), "place", 0)
    source = tables.read_table_stream(spark, folder, "feed_responses", max_files)
    run_stream(source.writeStream.foreachBatch(kept(per_batch)), f"{state_dir}/checkpoint", every_s)
    return totals.read_batch(totals.batch_ids()[-1], REPORTS)


def current_export(spark: SparkSession) -> DataFrame:
    """The store's TSV export as the newest finished batch left it."""
    run = workspace.current_run(spark, JOB)
    return (spark.read.schema(schemas.FLAT_ALERT).options(**tsv.TSV_OPTIONS).option("header", True).option("multiLine", True)
            .csv(workspace.read_json(spark, f"{run}/{EXPORT_LIST}")))

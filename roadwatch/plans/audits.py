"""Jobs that follow alerts and cached results through the system, and load the crawler's own files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch import workspace
from roadwatch.functions import geo, tsv
from roadwatch.functions.alerts import has_uuid
from roadwatch.functions.keys import request_key
from roadwatch.operators import feed, keyed, store
from roadwatch.operators.asof import last_before
from roadwatch.operators.dedup import first_per_key, store_duplicate_cleanup
from roadwatch.sources import json_alerts, tables


def alert_lifetime_per_uuid(spark: SparkSession, folder: str) -> DataFrame:
    """Per alert uuid its first and last publication and landing, and the seconds in between."""
    found = (tables.alert_log(spark, folder).where(has_uuid()).groupBy("uuid")
             .agg(F.min("pubMillis").alias("first_pub_millis"), F.max("pubMillis").alias("last_pub_millis"),
                  F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at")))
    landed_s = F.unix_micros("last_landed_at") / 1_000_000
    return found.withColumn("lifetime_s", landed_s - F.col("first_pub_millis") / 1000)


def alert_stage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per alert uuid whether the feed, the landed log, the store and the TSV export hold it."""
    elements = feed.elements(tables.feed_responses(spark, folder))
    # Found in an array, text keeps its quotes, which tells it from numbers, booleans, objects and lists.
    uuid = F.from_json("alert", "uuid string").getField("uuid")
    is_text = F.get_json_object(F.concat(F.lit("["), "alert", F.lit("]")), "$[*].uuid").startswith('"')
    in_feed = elements.where(F.json_object_keys("alert").isNotNull()).select(F.when(is_text, uuid).alias("uuid"))
    exported = tables.tsv_lines(spark, folder).select(F.get(tsv.clean_fields("line"), 0).alias("uuid")).where("uuid <> 'uuid'")
    stages = {"in_feed": in_feed, "in_log": tables.alert_log(spark, folder).select("uuid"),
              "in_store": tables.stored_alerts(spark, folder).select("uuid"), "in_export": exported}
    seen = None
    for stage, uuids in stages.items():
        marked = uuids.where(has_uuid()).select("uuid", *[F.lit(stage == s).alias(s) for s in stages])
        seen = marked if seen is None else seen.unionByName(marked)
    return seen.groupBy("uuid").agg(*[F.bool_or(s).alias(s) for s in stages])


def cache_outcome_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each search with the cached record it should have met, to find results lost before their time."""
    requests = tables.search_requests(spark, folder).select("seq", request_key().alias("clave"), "ts_ms", "fuente")
    writes = keyed.with_record_keys(tables.cache_writes(spark, folder)).where("accepted")
    found = last_before(requests, writes, "clave", "ts_ms", F.struct("ts_ms", "seq", "ttl_s"), "write")
    live = F.col("write").isNotNull() & (F.col("write.ttl_s").isNull() | (
        F.col("ts_ms") < F.col("write.ts_ms") + 1000 * F.col("write.ttl_s").cast("bigint")))
    outcome = (F.when(F.col("fuente").isNull(), "failed")
               .when(F.col("fuente") == "cache", F.when(live, "hit").otherwise("unexplained hit"))
               .when(F.col("fuente") == "elasticsearch", F.when(live, "lost").otherwise("miss")))
    return found.select("seq", "clave", F.col("write.seq").alias("write_seq"), outcome.alias("outcome"))


def jams_around_accidents(spark: SparkSession, folder: str, distance_m: float = 1000.0, minutes: int = 60) -> DataFrame:
    """Per accident the jams reported near it in the time before and after.

    Places meet in cells of space and time that are at least as large as the
    limits: each accident looks into its own cell and those around it.  Cells get
    wider in degrees of longitude towards the poles and close at 180.  Alerts
    from the same place and time are counted first and meet once.
    """
    first = first_per_key(tables.alert_log(spark, folder).where(has_uuid()), ["uuid"], ["seq"])
    placed = (first.select("seq", "uuid", F.upper("type").alias("type"), F.col("location.x").alias("x"), F.col("location.y").alias("y"), "pubMillis")
              .where(F.col("pubMillis").isNotNull() & geo.is_placed()))
    height = 1.001 * distance_m / geo.DEGREE_M
    span = minutes * 60_000

    def cells_round(band: Column) -> Column:
        """Number of cells round the globe in a band of latitude, none narrower than the distance."""
        farthest = (F.greatest(F.abs(band), F.abs(band + 1)) + 1) * height
        return F.when(farthest < 89, F.greatest(F.floor(360 * F.cos(F.radians(farthest)) / height), F.lit(1))).otherwise(F.lit(1)).cast("long")

    def cell(band: Column) -> Column:
        count = cells_round(band)
        return F.pmod(F.floor(F.pmod(F.col("x") + 180, F.lit(360.0)) * count / 360).cast("long"), count)

    band, hour = geo.latitude_band(F.col("y"), height), F.floor(F.col("pubMillis") / span).cast("long")
    jams = (placed.where("type = 'JAM'").groupBy("x", "y", "pubMillis").agg(F.count("*").alias("jams")).withColumn("band", band)
            .select("band", cell(F.col("band")).alias("cell"), hour.alias("hour"), F.col("x").alias("jx"), F.col("y").alias("jy"),
                    F.col("pubMillis").alias("jt"), "jams"))
    accidents = placed.where("type = 'ACCIDENT'").select("seq", "uuid", "x", "y", "pubMillis")
    around = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    looking = (accidents.select("x", "y", "pubMillis").distinct().withColumn("band", F.explode(F.transform(around, lambda k: band + k)))
               .withColumn("cell", F.explode(F.array_distinct(F.transform(
                   around, lambda k: F.pmod(cell(F.col("band")) + k, cells_round(F.col("band")))))))
               .withColumn("hour", F.explode(F.transform(around, lambda k: hour + k))))
    near = looking.join(jams, ["band", "cell", "hour"]).where(geo.distance_m(F.col("y"), F.col("x"), F.col("jy"), F.col("jx")) <= distance_m)
    apart = F.col("jt") - F.col("pubMillis")
    counts = near.groupBy("x", "y", "pubMillis").agg(F.sum(F.when((apart >= -span) & (apart < 0), F.col("jams"))).alias("jams_before"),
                                                     F.sum(F.when((apart >= 0) & (apart < span), F.col("jams"))).alias("jams_after"))
    return (accidents.join(counts, ["x", "y", "pubMillis"], "left").select("seq", "uuid", "jams_before", "jams_after")
            .fillna(0, ["jams_before", "jams_after"]))


def crawler_file_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load the crawler's JSON array files into the store, one after the other; one row per file.

    The landed log gives one file per crawl round, of any size.  Stored alerts
    never change, so an alert belongs to the first file that has its uuid, and all
    loads are worked out at once.  The store they leave is published with the run.
    """
    out = workspace.new_run_dir(spark, "crawler_file_loads")
    json_alerts.write_array_files(tables.alert_log(spark, folder), f"{out}/files")
    json_alerts.broken_array_files(spark, f"{out}/files").write.json(f"{out}/unreadable")
    elements = json_alerts.array_elements(spark, f"{out}/files")
    start = store_duplicate_cleanup(tables.stored_alerts(spark, folder)).select(*store.STORE_COLUMNS)
    first = first_per_key(elements.where(has_uuid()), ["uuid"], ["crawl_round", "position"])
    new = first.join(start.select("uuid"), "uuid", "left_anti").select(
        store.new_store_id(F.col("uuid")).alias("_id"), *store.ALERT_COLUMNS, F.current_timestamp().alias("stored_at"), "crawl_round")
    start.withColumn("crawl_round", F.lit(None).cast("long")).unionByName(new).write.parquet(f"{out}/store")

    stored = spark.read.parquet(f"{out}/store").groupBy("crawl_round").agg(F.count("*").alias("inserted"))
    before = stored.where("crawl_round IS NULL").select(F.sum("inserted")).scalar()
    files = elements.groupBy("crawl_round").agg(
        F.count("position").alias("elements"), F.count_if("rejected").alias("rejected"),
        F.count_if(F.col("position").isNotNull() & ~F.col("rejected") & ~F.coalesce(has_uuid(), F.lit(False))).alias("without_uuid"))
    loads = files.join(stored.where("crawl_round IS NOT NULL"), "crawl_round", "left").fillna(0, ["inserted"])
    so_far = Window.orderBy("crawl_round").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per file
    result = loads.select("crawl_round", "elements", "rejected", "without_uuid", "inserted",
                          (F.col("elements") - F.col("rejected") - F.col("without_uuid") - F.col("inserted")).alias("duplicates"),
                          (F.coalesce(before, F.lit(0)) + F.sum("inserted").over(so_far)).alias("store_size"))
    result.write.parquet(f"{out}/loads")
    workspace.publish(spark, out)
    return spark.read.parquet(f"{out}/loads")


ALERT_LIFETIME_PER_UUID_SQL = """
SELECT uuid, min(pubMillis) AS first_pub_millis, max(pubMillis) AS last_pub_millis,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       epoch_us(max(landed_at)) / 1000000 - min(pubMillis) / 1000 AS lifetime_s
FROM alert_log WHERE uuid <> '' GROUP BY uuid
"""

CACHE_OUTCOME_AUDIT_SQL = """
WITH w AS (
  SELECT coalesce(nullif(id, ''), nullif(_id, '')) AS clave, ts_ms, seq, ttl_s FROM cache_writes
  WHERE payload <> '' AND NOT regexp_full_match(payload, '\\s*\\{\\s*\\}\\s*')
), r AS (
  SELECT seq, coalesce(indice, 'hazards') || ':' || coalesce(tipo, 'match_all') AS clave, ts_ms, fuente FROM search_requests
), m AS (
  SELECT r.seq, r.clave, r.ts_ms, r.fuente, max(struct_pack(t := w.ts_ms, s := w.seq, ttl := w.ttl_s)) FILTER (WHERE w.seq IS NOT NULL) AS w
  FROM r LEFT JOIN w ON w.clave = r.clave AND w.ts_ms < r.ts_ms GROUP BY ALL
), l AS (
  SELECT *, w IS NOT NULL AND (w.ttl IS NULL OR ts_ms < w.t + 1000 * w.ttl) AS live FROM m
)
SELECT seq, clave, w.s AS write_seq,
       CASE WHEN fuente IS NULL THEN 'failed' WHEN fuente = 'cache' THEN CASE WHEN live THEN 'hit' ELSE 'unexplained hit' END
            WHEN fuente = 'elasticsearch' THEN CASE WHEN live THEN 'lost' ELSE 'miss' END END AS outcome
FROM l
"""

JAMS_AROUND_ACCIDENTS_SQL = """
WITH f AS (
  SELECT seq, uuid, upper(type) AS type, location.x AS x, location.y AS y, pubMillis AS t FROM alert_log WHERE uuid <> ''
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY seq) = 1
), p AS (
  SELECT * FROM f WHERE t IS NOT NULL AND isfinite(x) AND isfinite(y) AND NOT (x = 0 AND y = 0)
), n AS (
  SELECT a.seq, j.t - a.t AS d FROM p a JOIN p j ON a.type = 'ACCIDENT' AND j.type = 'JAM' AND abs(j.t - a.t) <= 3600000
  WHERE 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(j.y - a.y) / 2), 2)
        + cos(radians(a.y)) * cos(radians(j.y)) * pow(sin(radians(j.x - a.x) / 2), 2)))) <= 1000
)
SELECT a.seq, a.uuid, count(n.d) FILTER (WHERE n.d >= -3600000 AND n.d < 0) AS jams_before,
       count(n.d) FILTER (WHERE n.d >= 0 AND n.d < 3600000) AS jams_after
FROM p a LEFT JOIN n ON n.seq = a.seq WHERE a.type = 'ACCIDENT' GROUP BY a.seq, a.uuid
"""

CRAWLER_FILE_LOADS_SQL = """
WITH e AS (
  SELECT *, uuid IS NULL AND type IS NULL AND subtype IS NULL AND street IS NULL AND nearBy IS NULL AND location IS NULL
            AND pubMillis IS NULL AS rejected,
         uuid <> '' AND row_number() OVER (PARTITION BY uuid ORDER BY crawl_round, seq) = 1
            AND NOT EXISTS (SELECT 1 FROM stored_alerts s WHERE s.uuid = a.uuid) AS fresh
  FROM alert_log a
), g AS (
  SELECT crawl_round, count(*) AS elements, count(*) FILTER (WHERE rejected) AS rejected,
         count(*) FILTER (WHERE NOT rejected AND coalesce(uuid, '') = '') AS without_uuid, count(*) FILTER (WHERE fresh) AS inserted
  FROM e GROUP BY crawl_round
)
SELECT crawl_round, elements, rejected, without_uuid, inserted, elements - rejected - without_uuid - inserted AS duplicates,
       CAST((SELECT count(DISTINCT uuid) FROM stored_alerts) + sum(inserted) OVER (ORDER BY crawl_round) AS BIGINT) AS store_size
FROM g
"""

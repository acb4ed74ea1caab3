"""Physical plans: pushdown, pruning, no Python in built-in paths, no single-task funnels."""

from __future__ import annotations

import re

import pytest

from roadwatch.plans import alerts, cache, feed, files, incidents, store


def single_partition_inputs(plan: str) -> list[str]:
    """Operators feeding each single-partition exchange of a formatted plan."""
    ids = re.findall(r"\((\d+)\) Exchange\nInput \[[^\n]*\]\nArguments: SinglePartition", plan)
    tree = plan.split("\n\n\n")[0].splitlines()
    feeders = []
    for node_id in ids:
        for i, line in enumerate(tree):
            if line.rstrip().endswith(f"Exchange ({node_id})") and i + 1 < len(tree):
                feeders.append(tree[i + 1].strip(" +-:"))
    return feeders


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


BUILT_IN_ONLY = [
    incidents.incidents_by_district, incidents.incident_counts_per_cell, incidents.valid_flat_alerts,
    alerts.duplicate_uuid_report, alerts.exact_distinct_alerts, alerts.conflicting_uuid_versions,
    alerts.alert_sightings_per_uuid, alerts.alerts_outside_box, alerts.alerts_by_grid_cell,
    alerts.empty_grid_cells, alerts.alert_publication_lag_quantiles,
    store.new_alerts_to_insert, store.ingest_totals,
    files.tsv_typed_scan, files.invalid_tsv_rows,
    feed.rejected_feed_alerts, feed.feed_response_health, feed.conformed_feed_alerts,
    cache.record_keys, cache.live_records_as_of, cache.record_lookup, cache.cached_result_counts,
    cache.search_cache_statistics, cache.failed_requests_per_key, cache.latency_by_source,
]


@pytest.mark.parametrize("job", BUILT_IN_ONLY, ids=[j.__name__ for j in BUILT_IN_ONLY])
def test_no_python_and_no_single_partition(spark, folder, capsys, job):
    plan = plan_of(job(spark, folder), capsys)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan
    # A single-partition exchange is only allowed to merge one partial aggregate row per task.
    for feeder in single_partition_inputs(plan):
        assert feeder.split(" ")[0] in ("HashAggregate", "ObjectHashAggregate", "SortAggregate"), feeder


def test_filters_and_columns_reach_the_scan(spark, folder, capsys):
    plan = plan_of(incidents.incidents_by_district(spark, folder), capsys)
    assert "PushedFilters: [IsNotNull(uuid), Not(EqualTo(uuid,))]" in plan
    scan_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    for unused in ("crawl_round", "landed_at", "type:"):
        assert unused not in scan_schema


def test_first_per_key_limits_before_the_shuffle(spark, folder, capsys):
    plan = plan_of(alerts.first_alert_per_uuid(spark, folder), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_grid_side_is_broadcast(spark, folder, capsys):
    plan = plan_of(alerts.empty_grid_cells(spark, folder), capsys)
    assert "BroadcastExchange" in plan


def test_aggregates_are_partial_before_the_shuffle(spark, folder, capsys):
    plan = plan_of(cache.search_cache_statistics(spark, folder), capsys)
    assert "partial_count" in plan or "partial_max_by" in plan


def test_single_partition_detection_sees_global_aggregates(spark, folder, capsys):
    feeders = single_partition_inputs(plan_of(store.ingest_totals(spark, folder), capsys))
    assert feeders and all(f.startswith("HashAggregate") for f in feeders)


def _hash_exchanges(plan: str) -> list[tuple[str, str]]:
    """(hash keys, producing operator) of every hash-partitioning exchange in a physical plan.

    The producer is the first operator below the exchange that is not a filter or projection.
    """
    lines = plan.splitlines()
    out = []
    for i, line in enumerate(lines):
        m = re.search(r"Exchange hashpartitioning\(([^)]*?), \d+\)", line)
        if not m:
            continue
        j = i + 1
        while j < len(lines) and lines[j].strip(" +-:*()0123456789").startswith(("Filter", "Project")):
            j += 1
        if j < len(lines):
            out.append((m.group(1), lines[j].strip(" +-:*()0123456789")))
    return out


def test_lifetime_fold_never_hashes_raw_rows_on_the_key_alone(spark):
    from pyspark.sql import functions as F

    from roadwatch.operators import repeats
    # Made-up requests: one never-quiet hot key (one segment) and a few small keys.
    hot = spark.range(3000).select(F.concat(F.lit("hot"), (F.col("id") % 1).cast("string")).alias("clave"),
                                   (F.col("id") * 10_000).alias("ts_ms"), F.col("id").alias("seq"))
    rest = spark.range(300).select(F.concat(F.lit("k"), (F.col("id") % 7).cast("string")).alias("clave"),
                                   (F.col("id") * 97_000).alias("ts_ms"), (F.col("id") + 10_000).alias("seq"))
    marked = repeats.mark_segments(hot.unionByName(rest), "clave", "ts_ms", "seq", 300_000)
    plan = marked._jdf.queryExecution().executedPlan().toString()
    exchanges = _hash_exchanges(plan)
    assert exchanges
    for keys, feeder in exchanges:
        if "_b#" not in keys:
            # Shuffles that ignore the time bucket may only move per-bucket summaries.
            assert "Aggregate" in feeder, (keys, feeder)

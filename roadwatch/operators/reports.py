"""Incident count reports.

Four reports count incidents by district (``nearBy``), by subtype (the
report labelled "type" groups by subtype), by observed (district,
subtype) pairs and by street.  Null keys are groups of their own and text
compares exactly.  ``all_reports`` computes the four in one scan and one
shuffle with grouping sets, plus the grand total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.grid import cell_of
from roadwatch.functions.text import nfc

TOTAL = "total_incidentes"

# Report name -> grouping columns of the incident table.
REPORT_KEYS = {
    "comuna": ("nearBy",),
    "tipo": ("subtype",),
    "comuna_y_tipo": ("nearBy", "subtype"),
    "calle": ("street",),
}
# Report name -> (column names in the report) for the written folders.
REPORT_COLUMNS = {
    "comuna": ("comuna", TOTAL),
    "tipo": ("tipo_incidente", TOTAL),
    "comuna_y_tipo": ("comuna", "tipo_incidente", TOTAL),
    "calle": ("calle", TOTAL),
}


def _count(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(TOTAL))


def incidents_by_district(incidents: DataFrame) -> DataFrame:
    return _count(incidents, "nearBy").select(F.col("nearBy").alias("comuna"), TOTAL)


def incidents_by_subtype(incidents: DataFrame) -> DataFrame:
    return _count(incidents, "subtype").select(F.col("subtype").alias("tipo_incidente"), TOTAL)


def incidents_by_district_subtype(incidents: DataFrame) -> DataFrame:
    return (_count(incidents, "nearBy", "subtype")
            .select(F.col("nearBy").alias("comuna"), F.col("subtype").alias("tipo_incidente"), TOTAL))


def incidents_by_street(incidents: DataFrame) -> DataFrame:
    return _count(incidents, "street").select(F.col("street").alias("calle"), TOTAL)


def all_reports(incidents: DataFrame, with_total: bool = False) -> DataFrame:
    """The four reports as one table: report, comuna, tipo_incidente, calle, total_incidentes.

    One grouping-sets aggregate; ``grouping_id`` tells a null key from a
    column the report does not use.  With ``with_total`` a row with report
    'total' carries the number of incidents.
    """
    sets = [["nearBy"], ["subtype"], ["nearBy", "subtype"], ["street"]]
    if with_total:
        sets.append([])
    gid_to_report = {3: "comuna", 5: "tipo", 1: "comuna_y_tipo", 6: "calle", 7: "total"}
    grouped = (incidents.groupingSets(sets, "nearBy", "subtype", "street")
               .agg(F.count(F.lit(1)).alias(TOTAL), F.grouping_id().alias("gid")))
    report = F.lit(None).cast("string")
    for gid, name in gid_to_report.items():
        report = F.when(F.col("gid") == gid, F.lit(name)).otherwise(report)
    return grouped.select(report.alias("report"), F.col("nearBy").alias("comuna"),
                          F.col("subtype").alias("tipo_incidente"),
                          F.col("street").alias("calle"), F.col(TOTAL).cast("bigint").alias(TOTAL))


def report_rows(reports: DataFrame, name: str) -> DataFrame:
    """One report, with only its own columns, out of ``all_reports``."""
    return reports.where(F.col("report") == name).select(*REPORT_COLUMNS[name])


def top_streets(incidents: DataFrame, k: int = 10) -> DataFrame:
    """The k streets with most incidents (null street excluded), ties by street text."""
    top = (_count(incidents.where(F.col("street").isNotNull()), "street")
           .orderBy(F.col(TOTAL).desc(), F.col("street").asc()).limit(k))
    w = Window.orderBy(F.col(TOTAL).desc(), F.col("street").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      F.col("street").alias("calle"), TOTAL)


def incidents_per_day_by_district(incidents: DataFrame) -> DataFrame:
    """Incidents per UTC calendar day of ``timestamp`` and district."""
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / F.lit(86400)).cast("int"))
    return (incidents.withColumn("day", day)
            .groupBy("day", "nearBy").agg(F.count(F.lit(1)).alias(TOTAL))
            .select("day", F.col("nearBy").alias("comuna"), TOTAL))


def incident_counts_per_cell(incidents: DataFrame) -> DataFrame:
    """Incidents per crawl-grid cell; incidents outside the box are not counted."""
    row, col = cell_of("x_norm", "y_norm")
    return (incidents.select(row.alias("row_idx"), col.alias("col_idx"))
            .where(F.col("row_idx").isNotNull())
            .groupBy("row_idx", "col_idx").agg(F.count(F.lit(1)).alias(TOTAL)))


def consistency_checks(reports_with_total: DataFrame) -> DataFrame:
    """Checks that each report sums to the incident count and that pairs roll up.

    Input: ``all_reports(incidents, with_total=True)``, a table with one
    row per group, so every step here works on group counts, never on
    incidents.
    """
    r = reports_with_total
    incident_count = r.where(F.col("report") == "total").select(F.sum(TOTAL)).scalar()
    # One row per report even where there are no incidents to group.
    names = ("comuna", "tipo", "comuna_y_tipo", "calle")
    sums = r.agg(*[F.coalesce(F.sum(F.when(F.col("report") == n, F.col(TOTAL))), F.lit(0)).alias(n) for n in names])
    sum_checks = sums.select(F.explode(F.array(*[
        F.struct(F.lit(f"{n}_sum").alias("check"), F.col(n).alias("actual")) for n in names])).alias("c")).select(
            "c.check", F.coalesce(incident_count, F.lit(0)).alias("expected"), "c.actual")

    pairs = r.where(F.col("report") == "comuna_y_tipo")

    def rollup(name: str, key: str) -> DataFrame:
        single = r.where(F.col("report") == name).select(F.col(key).alias("k"), TOTAL)
        rolled = pairs.groupBy(F.col(key).alias("k")).agg(F.sum(TOTAL).alias("pair_sum"))
        joined = single.join(rolled, single["k"].eqNullSafe(rolled["k"]), "left")
        return joined.agg(
            F.lit(f"rollup_{name}").alias("check"),
            F.count(F.lit(1)).alias("expected"),
            F.count_if(F.col(TOTAL) == F.col("pair_sum")).alias("actual"))

    checks = sum_checks.unionByName(rollup("comuna", "comuna")).unionByName(rollup("tipo", "tipo_incidente"))
    return checks.select("check", F.col("expected").cast("bigint").alias("expected"),
                         F.col("actual").cast("bigint").alias("actual"),
                         (F.col("expected") == F.col("actual")).alias("passed"))


def street_district_crosswalk(incidents: DataFrame) -> DataFrame:
    """Per street and district: incidents, and the share of the street's incidents.

    The street report merges equal names across districts; this shows
    which districts a street name spans.  The window runs over the
    aggregated (street, district) pairs, one partition per street.
    """
    pairs = (incidents.where(F.col("street").isNotNull())
             .groupBy("street", "nearBy").agg(F.count(F.lit(1)).alias(TOTAL)))
    per_street = Window.partitionBy("street")
    return (pairs.select(F.col("street").alias("calle"), F.col("nearBy").alias("comuna"), TOTAL,
                         F.count(F.lit(1)).over(per_street).alias("districts"),
                         (F.col(TOTAL) / F.sum(TOTAL).over(per_street)).alias("share")))


def incident_hotspots(incidents_with_round: DataFrame, rounds: Column, min_z: float = 3.0, min_incidents: int = 3) -> DataFrame:
    """Crawl-grid cells whose incident count in a round is far above the cell's usual level.

    Input: incidents with ``crawl_round``, and the number of crawl rounds.  Counts per (round, cell) are
    compared with the cell's mean and standard deviation over all rounds
    (rounds without incidents count as zero); a hotspot has at least
    ``min_incidents`` incidents and a z-score of at least ``min_z``.
    Statistics are one aggregate per cell, so no window spans the data.
    """
    row, col = cell_of("x_norm", "y_norm")
    counts = (incidents_with_round.select("crawl_round", row.alias("row_idx"), col.alias("col_idx"))
              .where(F.col("row_idx").isNotNull())
              .groupBy("crawl_round", "row_idx", "col_idx").agg(F.count(F.lit(1)).alias(TOTAL)))
    stats = (counts.groupBy("row_idx", "col_idx")
             .agg(F.sum(TOTAL).alias("s"), F.sum(F.col(TOTAL) * F.col(TOTAL)).alias("ss")))
    mean = F.col("s") / rounds
    std = F.sqrt(F.greatest(F.col("ss") / rounds - mean * mean, F.lit(0.0)))
    stats = stats.select("row_idx", "col_idx", mean.alias("mean_incidents"), std.alias("std_incidents"))
    z = F.when(F.col("std_incidents") > 0,
               (F.col(TOTAL) - F.col("mean_incidents")) / F.col("std_incidents"))
    return (counts.join(stats, ["row_idx", "col_idx"])
            .select("crawl_round", "row_idx", "col_idx", TOTAL, "mean_incidents", "std_incidents", z.alias("z"))
            .where((F.col(TOTAL) >= min_incidents) & (F.col("z") >= min_z)))


def street_name_variants(incidents: DataFrame) -> DataFrame:
    """Streets whose names differ only in case, spacing or Unicode form, with incidents per spelling.

    The street report compares names exactly, so such spellings split one
    street into several groups.  Names are normalized once per distinct
    spelling (NFC, trimmed, inner spaces collapsed, lower-cased) and joined
    back to the per-spelling counts.
    """
    counts = _count(incidents.where(F.col("street").isNotNull()), "street")
    spellings = counts.select("street", F.lower(F.regexp_replace(F.trim(nfc(F.col("street"))), r"\s+", " "))
                              .alias("normalized"))
    per_name = Window.partitionBy("normalized")
    joined = counts.join(spellings, "street")
    return (joined.select("normalized", F.col("street").alias("calle"), TOTAL,
                          F.count(F.lit(1)).over(per_name).alias("spellings"))
            .where(F.col("spellings") > 1))

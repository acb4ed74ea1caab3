"""Feed jobs: unpack landed map-feed responses, list rejects, summarise each crawl round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import feed
from roadwatch.sources import tables


def rejected_feed_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed elements that conforming or the uuid check rejects, with the first reason."""
    return feed.rejected_alerts(tables.feed_responses(spark, folder))


def feed_response_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawl round: responses, errors, unreadable bodies, empty cells, alerts and cells."""
    return feed.response_health(tables.feed_responses(spark, folder))


def conformed_feed_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed alerts of all landed responses, computed in one batch pass."""
    return feed.conformed_alerts(tables.feed_responses(spark, folder))


_ELEMENTS_CTE = """
WITH ok AS (
  SELECT response_id, body FROM feed_responses
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), arr AS (
  SELECT response_id, json_extract(body, '$.alerts') AS a FROM ok
  WHERE coalesce(json_type(json_extract(body, '$.alerts')) = 'ARRAY', false)
), el AS (
  SELECT response_id, CAST(i - 1 AS INTEGER) AS position, json_extract(a, '$[' || (i - 1) || ']') AS e
  FROM arr, range(1, CAST(json_array_length(a) AS BIGINT) + 1) AS r(i)
), parts AS (
  SELECT response_id, position, e,
         coalesce(json_type(e) = 'OBJECT', false) AS is_obj,
         coalesce(json_type(json_extract(e, '$.location')) = 'OBJECT', false) AS loc_obj
  FROM el
), flags AS (
  SELECT response_id, position, e,
         is_obj AND coalesce(json_exists(e, '$.uuid'), false) AS has_uuid,
         is_obj AND coalesce(json_exists(e, '$.type'), false) AS has_type,
         is_obj AND loc_obj AS has_location,
         is_obj AND loc_obj AND coalesce(json_exists(e, '$.location.x'), false) AS has_x,
         is_obj AND loc_obj AND coalesce(json_exists(e, '$.location.y'), false) AS has_y,
         is_obj AND coalesce(json_exists(e, '$.pubMillis'), false) AS has_pub
  FROM parts
)
"""

REJECTED_FEED_ALERTS_SQL = _ELEMENTS_CTE + """
SELECT response_id, position, reason FROM (
  SELECT response_id, position,
         CASE WHEN NOT has_uuid THEN 'missing uuid'
              WHEN NOT has_type THEN 'missing type'
              WHEN NOT has_location THEN 'missing location'
              WHEN NOT has_x THEN 'missing x'
              WHEN NOT has_y THEN 'missing y'
              WHEN NOT has_pub THEN 'missing pubMillis'
              WHEN json_extract_string(e, '$.uuid') IS NULL OR json_extract_string(e, '$.uuid') = ''
                THEN 'empty uuid' END AS reason
  FROM flags
) r WHERE reason IS NOT NULL
"""

FEED_RESPONSE_HEALTH_SQL = """
WITH r0 AS (
  SELECT response_id, crawl_round, cell_row, cell_col, status,
         status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
  FROM feed_responses
), rn AS (
  SELECT *, CASE WHEN is_obj AND coalesce(json_type(json_extract(body, '$.alerts')) = 'ARRAY', false)
                 THEN json_array_length(json_extract(body, '$.alerts')) ELSE 0 END AS n
  FROM (SELECT r.*, f.body FROM r0 r JOIN feed_responses f USING (response_id)) x
)
SELECT crawl_round, count(*) AS responses, count(*) FILTER (WHERE status <> 200) AS errors,
       count(*) FILTER (WHERE status = 200 AND NOT coalesce(json_valid(body), false)) AS unreadable,
       count(*) FILTER (WHERE is_obj AND n = 0) AS empty, CAST(sum(n) AS BIGINT) AS alerts,
       count(DISTINCT (cell_row, cell_col)) AS cells
FROM rn GROUP BY crawl_round
"""

CONFORMED_FEED_ALERTS_SQL = _ELEMENTS_CTE + """
SELECT response_id, position,
       json_extract_string(e, '$.uuid') AS uuid,
       json_extract_string(e, '$.type') AS type,
       CASE WHEN json_exists(e, '$.subtype') THEN json_extract_string(e, '$.subtype') ELSE '' END AS subtype,
       CASE WHEN json_exists(e, '$.street') THEN json_extract_string(e, '$.street') ELSE '' END AS street,
       CASE WHEN json_exists(e, '$.nearBy') THEN json_extract_string(e, '$.nearBy') ELSE '' END AS nearBy,
       struct_pack(
         x := CASE WHEN json_type(e, '$.location.x') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                   THEN CAST(json_extract(e, '$.location.x') AS DOUBLE) END,
         y := CASE WHEN json_type(e, '$.location.y') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                   THEN CAST(json_extract(e, '$.location.y') AS DOUBLE) END) AS location,
       CASE WHEN json_type(e, '$.pubMillis') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(e, '$.pubMillis') AS BIGINT) END AS pubMillis
FROM flags
WHERE has_uuid AND has_type AND has_location AND has_x AND has_y AND has_pub
"""

"""Keys of the search cache: request keys and record keys.

A search request is cached under ``<index>:<type>``, where a request that
names no index searches ``hazards`` and one that names no type runs
``match_all``.  A posted record is cached under its ``id`` or, lacking
one, its ``_id``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.config import DEFAULT_INDEX, DEFAULT_QUERY_TYPE
from roadwatch.functions.alerts import col_or_name


def request_key(indice: Column | str = "indice", tipo: Column | str = "tipo") -> Column:
    """``indice:tipo`` with the defaults for nulls; text is kept exactly."""
    return F.concat(F.coalesce(col_or_name(indice), F.lit(DEFAULT_INDEX)), F.lit(":"),
                    F.coalesce(col_or_name(tipo), F.lit(DEFAULT_QUERY_TYPE)))


def record_key(id_: Column | str = "id", oid: Column | str = "_id", numeric_id: bool = False) -> Column:
    """``id`` when non-empty (the text "0" counts), else ``_id`` when non-empty, else null.

    With ``numeric_id`` the id column holds numbers: a zero id counts as
    missing, as a falsy value does for the cache, and the key is its text.
    """
    id_, oid = col_or_name(id_), col_or_name(oid)
    if numeric_id:
        id_text = F.when(id_ != F.lit(0), id_.cast("string"))
    else:
        id_text = F.when(id_ != F.lit(""), id_)
    return F.when(id_text.isNotNull(), id_text).when(oid != F.lit(""), oid.cast("string"))


def is_empty_payload(payload: Column | str = "payload") -> Column:
    """Null, empty text or an empty JSON object: the cache refuses such a write."""
    p = col_or_name(payload)
    return p.isNull() | (p == F.lit("")) | p.rlike(r"^\s*\{\s*\}\s*$")


def write_accepted(clave: Column | str = "clave", payload: Column | str = "payload") -> Column:
    """A write is kept when it has a key and a non-empty payload."""
    return col_or_name(clave).isNotNull() & ~is_empty_payload(payload)

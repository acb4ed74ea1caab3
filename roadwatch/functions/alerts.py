"""Expressions over alert columns: flattening, validity, time truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """Empty text becomes null; any other text (spaces included) is kept."""
    c = col_or_name(c)
    return F.when(c != F.lit(""), c)


def has_uuid(uuid: Column | str = "uuid") -> Column:
    """A uuid that is neither null nor empty (whitespace counts as a value)."""
    uuid = col_or_name(uuid)
    return uuid.isNotNull() & (uuid != F.lit(""))


def flat_columns(location: str = "location") -> list[Column]:
    """The eight flat alert columns of a nested alert row."""
    return [
        F.col("uuid"), F.col("type"), F.col("subtype"), F.col("street"), F.col("nearBy"),
        F.col(f"{location}.x").alias("x"), F.col(f"{location}.y").alias("y"),
        F.col("pubMillis"),
    ]


def is_valid_flat(uuid: str = "uuid", x: str = "x", y: str = "y",
                  pub_millis: str = "pubMillis") -> Column:
    """A flat alert is valid with a non-empty uuid, both coordinates and a time."""
    return (has_uuid(uuid) & F.col(x).isNotNull() & F.col(y).isNotNull()
            & F.col(pub_millis).isNotNull())


def seconds_from_millis(name: str = "pubMillis") -> Column:
    """Epoch milliseconds to whole seconds, truncating toward zero (-1500 -> -1)."""
    return F.expr(f"`{name}` div 1000")


def all_alert_fields_null(location: str = "location") -> Column:
    """A landed row whose alert fields are all null: an element the conformer rejected."""
    cols = ["uuid", "type", "subtype", "street", "nearBy", location, "pubMillis"]
    cond = F.col(cols[0]).isNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNull()
    return cond

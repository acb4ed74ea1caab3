"""Conform one alert element of a map-feed response.

An element is kept only when it is a JSON object holding the keys
``uuid``, ``type``, ``location`` and ``pubMillis``, and its ``location``
is an object holding ``x`` and ``y``.  A key present with a null value
passes.  ``subtype``, ``street`` and ``nearBy`` default to "" when absent
while explicit nulls stay null.  Values are copied unchanged; a number
that does not fit its column type is null.

Key presence comes from ``json_object_keys`` (null for anything that is
not an object).  Each numeric field is parsed on its own, so one bad
number does not blank its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.config import DEFAULTED_FIELDS
from roadwatch.functions.alerts import col_or_name

TEXT_FIELDS_SCHEMA = ("uuid string, type string, subtype string, street string, "
                      "nearBy string, location string")

# Reasons, in the order they are checked.
REJECT_REASONS = ("missing uuid", "missing type", "missing location", "missing x",
                  "missing y", "missing pubMillis", "empty uuid")


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(body: Column | str = "body") -> Column:
    """True when the body is exactly one JSON value; an object may repeat a key.

    The parser stops after the first complete value.  Inside an object that goes
    on with a closing marker, and inside an array that must have one element,
    text after the value is an error or gives another count.
    """
    body = col_or_name(body)
    closed = F.from_json(F.concat(F.lit('{"body":'), body, F.lit(',"closed":1}')), "closed int", STRICT_JSON).getField("closed")
    alone = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", STRICT_JSON))
    return F.coalesce((closed == 1) & (alone == 1), F.lit(False))


def body_keys(body: Column | str = "body") -> Column:
    """Top-level keys of a body that is a valid JSON object; null otherwise."""
    body = col_or_name(body)
    return F.when(is_valid_json(body), F.json_object_keys(body))


def alert_elements(body: Column | str = "body") -> Column:
    """The ``alerts`` array of a body as raw JSON texts (null when absent or not an array).

    Text elements lose their quotes in parsing.  One that holds an object's JSON
    gets them back, so that it is not taken for an object.
    """
    body = col_or_name(body)
    elements = F.from_json(body, "alerts array<string>").getField("alerts")
    raw = F.from_json(body, "alerts string").getField("alerts")

    def quoted(text: Column) -> Column:
        as_text = F.regexp_extract(F.to_json(F.array(text)), r"(?s)\A\[(.*)\]\z", 1)
        return F.when(text.startswith("{") & raw.contains(as_text), as_text).otherwise(text)

    return F.when(raw.contains('"{'), F.transform(elements, quoted)).otherwise(elements)


def _has(keys: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(keys, F.lit(key)), F.lit(False))


def element_parts(elem: Column | str = "alert") -> dict[str, Column]:
    """Presence flags and parsed values of one element."""
    elem = col_or_name(elem)
    keys = F.json_object_keys(elem)
    text = F.from_json(elem, TEXT_FIELDS_SCHEMA)
    loc_text = text.getField("location")
    # Null unless the location is an object; text that holds an object's JSON is not.
    is_object = F.from_json(elem, "location struct<x: string>").getField("location").isNotNull()
    loc_keys = F.when(is_object, F.json_object_keys(loc_text))
    return {
        "keys": keys,
        "loc_keys": loc_keys,
        "has_uuid": _has(keys, "uuid"),
        "has_type": _has(keys, "type"),
        "has_location": _has(keys, "location") & loc_keys.isNotNull(),
        "has_x": _has(loc_keys, "x"),
        "has_y": _has(loc_keys, "y"),
        "has_pub": _has(keys, "pubMillis"),
        "uuid": text.getField("uuid"),
        "type": text.getField("type"),
        "subtype": text.getField("subtype"),
        "street": text.getField("street"),
        "nearBy": text.getField("nearBy"),
        "x": F.from_json(loc_text, "x double").getField("x"),
        "y": F.from_json(loc_text, "y double").getField("y"),
        "pubMillis": F.from_json(elem, "pubMillis bigint").getField("pubMillis"),
    }


def reject_reason(elem: Column | str = "alert") -> Column:
    """First failing check of an element, or null when the element is conformed and has a uuid."""
    p = element_parts(elem)
    return (F.when(~p["has_uuid"], F.lit("missing uuid"))
            .when(~p["has_type"], F.lit("missing type"))
            .when(~p["has_location"], F.lit("missing location"))
            .when(~p["has_x"], F.lit("missing x"))
            .when(~p["has_y"], F.lit("missing y"))
            .when(~p["has_pub"], F.lit("missing pubMillis"))
            .when(p["uuid"].isNull() | (p["uuid"] == F.lit("")), F.lit("empty uuid")))


def is_conformed(elem: Column | str = "alert") -> Column:
    """True when the element has every required key (null values allowed)."""
    p = element_parts(elem)
    return (p["has_uuid"] & p["has_type"] & p["has_location"] & p["has_x"] & p["has_y"]
            & p["has_pub"])


def conformed_columns(elem: Column | str = "alert") -> list[Column]:
    """The seven conformed alert fields, with "" for absent optional text."""
    p = element_parts(elem)
    cols = [p["uuid"].alias("uuid"), p["type"].alias("type")]
    for name in DEFAULTED_FIELDS:
        cols.append(F.when(_has(p["keys"], name), p[name]).otherwise(F.lit("")).alias(name))
    cols.append(F.struct(p["x"].alias("x"), p["y"].alias("y")).alias("location"))
    cols.append(p["pubMillis"].alias("pubMillis"))
    return cols

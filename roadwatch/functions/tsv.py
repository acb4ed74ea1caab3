"""Parse one physical line of an exported alert TSV into typed columns.

Rules: one trailing carriage return is dropped; fields are split on tabs,
where a field that starts with a double quote runs to its closing quote
and a doubled quote inside stands for one; fields are positional, missing
ones are null and extra ones ignored; empty text is null.  ``x`` and ``y``
must be decimal numbers (an exponent or NaN is allowed) and ``pubMillis``
an integer; anything else reads as null.  All of it is built from regular
expressions, so it runs inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.config import FLAT_FIELDS
from roadwatch.functions.alerts import col_or_name

# One field after its tab: a quoted run (closed before a tab or the end) or plain text.
# Possessive repeats never go back, so a field may be of any length.
FIELD_PATTERN = r'\t("[^"]*+(?:""[^"]*+)*+"(?=\t|\z)|[^\t]*+)'
# Anchored with \A and \z: Java's $ would also match before a trailing line break.
QUOTED_PATTERN = r'\A"[^"]*+(?:""[^"]*+)*+"\z'
DECIMAL_PATTERN = r"\A(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN)\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def strip_one_cr(line: Column | str) -> Column:
    """Drop exactly one trailing carriage return, if there is one."""
    line = col_or_name(line)
    return F.when(line.endswith(F.lit("\r")),
                  line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column | str) -> Column:
    """Array of raw field texts (quotes still in place) of a line without its CR."""
    return F.regexp_extract_all(F.concat(F.lit("\t"), strip_one_cr(line)), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble inner quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.rlike(QUOTED_PATTERN),
                  F.regexp_replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def clean_fields(line: Column | str) -> Column:
    """Array of field texts of a raw line: unquoted, with empty text as null.

    Splitting and unquoting happen in one expression, so every field column
    read from the array afterwards is a cheap lookup, even where Catalyst
    copies it into a filter.
    """
    return F.transform(split_fields(line), lambda f: F.nullif(unquote(f), F.lit("")))


def as_decimal_number(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def as_integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parsed_fields(fields: Column | str = "fields") -> list[Column]:
    """The eight typed flat-alert columns from the array ``clean_fields`` made of a line."""
    fields = col_or_name(fields)
    out = []
    for i, name in enumerate(FLAT_FIELDS):
        text = F.get(fields, i)
        if name in ("x", "y"):
            out.append(as_decimal_number(text).alias(name))
        elif name == "pubMillis":
            out.append(as_integer(text).alias(name))
        else:
            out.append(text.alias(name))
    return out

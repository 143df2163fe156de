"""CSV fields of raw text lines, split on the JVM without a Python round trip.

A line is split into its fields by one regular expression.  The line gets a comma in
front, so that each field, an empty first one too, is what follows a comma: either a double-quoted field (which may
hold commas, with ``""`` standing for a quote) or a run of non-commas.  The
quantifiers are possessive, so long quoted notes never backtrack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: quoted (commas allowed, "" is a quote) or plain.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'

# Text that stands for a missing value once a field is trimmed.
MISSING_TEXT = ("", "NA")

BYTE_ORDER_MARK = "﻿"


def split_fields(line: Column) -> Column:
    """The raw fields of a CSV line, quotes still on, as an array of strings."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """A field without its surrounding quotes, ``""`` turned back into ``"``."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def clean_value(field: Column) -> Column:
    """A field unquoted and trimmed of spaces; empty text and ``NA`` become null."""
    v = F.trim(unquote(field))
    return F.when(~v.isin(*MISSING_TEXT), v)


def header_names(line: Column) -> Column:
    """Column names of a header line, with a leading byte-order mark dropped."""
    fields = split_fields(F.regexp_replace(line, "^" + BYTE_ORDER_MARK, ""))
    return F.transform(fields, unquote)


def field_at(fields: Column, position: Column) -> Column:
    """The cleaned value of the field at 1-based ``position``; null when 0 or missing.

    ``position`` usually comes from ``array_position`` over a file's header names,
    computed once per file rather than once per line.
    """
    return F.when(position > 0, clean_value(F.try_element_at(fields, position)))


def whole_number(text: Column) -> Column:
    """Goals as an int: ``2`` and ``2.0`` give 2; any other text gives null."""
    return F.when(
        text.rlike(r"^[0-9]+(\.0*)?$"), F.regexp_extract(text, r"^([0-9]+)", 1).try_cast("int")
    )

"""Parsing of tab-separated edge and label lines.

A line is cleaned by dropping one final carriage return (files written with
CRLF endings) and then every trailing TAB. What remains is split on TAB. An
empty field means "no id"; ids are otherwise kept byte for byte: no trimming of
spaces, no quote handling, and ``#`` or ``,`` are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_line(line: Column | str) -> Column:
    """Drop one final CR, then all trailing TABs."""
    line = F.col(line) if isinstance(line, str) else line
    no_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.rtrim(no_cr, F.lit("\t"))


def has_edge_id(line: Column | str) -> Column:
    """True when field 1 or field 2 of the cleaned line is non-empty.

    The first two fields of a non-empty cleaned line are both empty exactly
    when the line starts with two TABs, so the test needs no split; filtering
    on it keeps the split out of the filter.
    """
    line = F.col(line) if isinstance(line, str) else line
    return (clean_line(line) != "") & ~line.startswith("\t\t")


def line_fields(line: Column | str) -> Column:
    """The TAB-separated fields of a cleaned line, empty fields kept.

    A blank line yields one empty field, as ``str.split`` would.
    """
    return F.split(clean_line(line), "\t", -1)


def field_count(fields: Column | str) -> Column:
    """Number of fields, empty middle fields included."""
    return F.size(F.col(fields) if isinstance(fields, str) else fields)


def empty_to_null(value: Column) -> Column:
    """An empty string means "no id"."""
    return F.nullif(value, F.lit(""))


def id_with_prefix(prefix: str, key: Column | str) -> Column:
    """A typed vertex id such as ``'o' || orderkey``; null when the key is null."""
    key = F.col(key) if isinstance(key, str) else key
    return F.concat(F.lit(prefix), key.cast("string"))

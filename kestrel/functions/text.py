"""Text expressions: line clean-up, field splitting, file-name stems and token normalising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line) -> Column:
    """Drop one trailing carriage return (files written with CR LF endings)."""
    return F.regexp_replace(_c(line), r"\r\z", "")


def file_stem(name) -> Column:
    """File name without its final extension: ``X.A.csv`` -> ``X.A``; no dot -> unchanged."""
    return F.regexp_replace(_c(name), r"\.[^.]*\z", "")


def first_dot_stem(name) -> Column:
    """Text before the first dot: ``X.A.csv`` and ``X.B.csv`` both give ``X``."""
    return F.substring_index(_c(name), ".", 1)


def _without_trailing(line, sep: str) -> Column:
    return F.regexp_replace(_c(line), "(" + _escape(sep) + r")+\z", "")


def _escape(sep: str) -> str:
    return "\\t" if sep == "\t" else "\\" + sep if sep in ".|+*?()[]{}^$\\" else sep


def fields(line, sep: str = ",") -> Column:
    """Split on every ``sep`` after dropping trailing empty fields (``a,b,,`` -> [a, b]).

    Mirrors the usual ``String.split`` rule of text readers: empty fields at the end are not
    fields. A line that is only separators, or empty, has no fields.
    """
    trimmed = _without_trailing(line, sep)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, _escape(sep), -1))


def field_count(line, sep: str = ",") -> Column:
    """Number of fields by the rule of :func:`fields`."""
    return F.size(fields(line, sep))


def before_first(line, sep: str) -> Column:
    """Text before the first ``sep`` (the whole text when there is none)."""
    return F.substring_index(_c(line), sep, 1)


def after_first(line, sep: str) -> Column:
    """Text after the first ``sep``; NULL when there is none."""
    pos = F.instr(_c(line), sep)
    return F.when(pos > 0, _c(line).substr(pos + 1, F.length(_c(line))))


def normalize_token(tok) -> Column:
    """Trim characters up to U+0020 at both ends (tabs, CR, spaces) and lower-case.

    No-break spaces and other Unicode blanks are not trimmed.
    """
    return F.lower(F.regexp_replace(_c(tok), r"^[\x00-\x20]+|[\x00-\x20]+\z", ""))


def split_tokens(text) -> Column:
    """Split on the space character only; empty pieces are kept."""
    return F.split(_c(text), " ", -1)

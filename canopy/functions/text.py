"""String expressions: POSIX path joins and manifest label parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from canopy.functions.arrays import col

# A label cell is valid when, without surrounding white space, it is a whole
# number 0-4, optionally written with a ".0" fraction (" 2" and "3.0" pass;
# "3,0", "5", "-1" and "unknown" do not).
VALID_LABEL = r"^[0-4](\.0)?$"


def join_path(a, b) -> Column:
    """Join two path parts the way POSIX path joining does.

    ``b`` is appended after a ``/`` unless ``a`` is empty or already ends in
    ``/``; a ``b`` that starts with ``/`` replaces ``a``. Null in, null out.
    """
    a, b = col(a), col(b)
    return (F.when(b.startswith("/"), b)
            .when((a == F.lit("")) | a.endswith("/"), F.concat(a, b))
            .otherwise(F.concat(a, F.lit("/"), b)))


def strip_space(c) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def parse_label(raw) -> Column:
    """The integer label of a manifest cell, or null when it is not valid."""
    t = strip_space(raw)
    return F.when(t.rlike(VALID_LABEL), F.substring(t, 1, 1).cast("int"))


def label_problem(raw) -> Column:
    """Why a label cell was set aside: 'missing', 'bad_label', or null if valid."""
    t = strip_space(raw)
    return (F.when(col(raw).isNull() | (t == F.lit("")), F.lit("missing"))
            .when(~t.rlike(VALID_LABEL), F.lit("bad_label")))


def file_name(c) -> Column:
    """Text after the last '/', the whole text when there is none."""
    return F.regexp_extract(col(c), r"([^/]*)$", 1)

"""Column helpers for the server's strings: paths, case folding, clean-up.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTROL_CHARS = "\t\r\n"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Case- and trailing-space-insensitive comparison key."""
    return F.lower(F.rtrim(col_(c)))


def host_separator(platform_id: str | Column) -> Column:
    """Path separator of a host: backslash on Windows (platform 1 or unknown)."""
    p = col_(platform_id)
    return F.when(p.isNull() | (p == 1), F.lit("\\")).otherwise(F.lit("/"))


def full_path(folder: str | Column, name: str | Column, sep: str | Column = "\\",
              empty_name_is_missing: bool = True) -> Column:
    """folder + sep + name; '' when a part is NULL (or, optionally, the name is '')."""
    folder, name = col_(folder), col_(name)
    sep = F.lit(sep) if isinstance(sep, str) else sep
    missing = folder.isNull() | name.isNull()
    if empty_name_is_missing:
        missing = missing | (name == "")
    return F.when(missing, F.lit("")).otherwise(F.concat(folder, sep, name))


def strip_controls(c: str | Column) -> Column:
    """Removes every tab, CR and LF."""
    return F.translate(col_(c), CONTROL_CHARS, "")


def controls_to_spaces(c: str | Column) -> Column:
    """Turns every tab, CR and LF into a space."""
    return F.translate(col_(c), CONTROL_CHARS, "   ")


def is_unc(c: str | Column) -> Column:
    """True for a UNC path (two leading backslashes)."""
    return col_(c).startswith("\\\\")


def is_logon_script_path(lowered: Column) -> Column:
    """Logon-script shares: a lower-cased path containing \\netlogon or \\sysvol\\."""
    return lowered.contains("\\netlogon") | lowered.contains("\\sysvol\\")


def bit_set(c: str | Column, mask: int) -> Column:
    return (col_(c).bitwiseAND(F.lit(mask)) != 0)


def idiv(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero; NULL when dividing by zero."""
    return F.when(b != 0, (a.cast("double") / b.cast("double")).cast("long"))

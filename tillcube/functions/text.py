"""Text cleaning for typed-in names and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcube.rules import TRIM_CHARS, WALK_IN_NAME


def strip(col: Column) -> Column:
    """Remove surrounding white space (space, tab, line breaks, NUL, vertical tab).

    NULL stays NULL.
    """
    return F.btrim(col, F.lit(TRIM_CHARS))


def blank_to_null(col: Column) -> Column:
    """Strip, then turn an empty result into NULL."""
    s = strip(col)
    return F.when(F.length(s) > 0, s)


def walk_in_name(name_type: Column, surname: Column, firstname: Column, nickname: Column) -> Column:
    """Display name of a customer registered at the counter.

    'full' gives 'Surname, Firstname', or whichever part is present; any other
    type gives the nickname.  Without usable text: 'Walk-in Customer'.
    """
    sur, first, nick = blank_to_null(surname), blank_to_null(firstname), blank_to_null(nickname)
    full = F.concat_ws(", ", sur, first)
    chosen = F.when(F.coalesce(name_type, F.lit("")) == "full", F.when(F.length(full) > 0, full)).otherwise(nick)
    return F.coalesce(chosen, F.lit(WALK_IN_NAME))


def like_literal(text: str) -> str:
    """Escape ``%``, ``_`` and the escape character so a LIKE pattern matches ``text`` literally."""
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")

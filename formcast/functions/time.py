"""Game time parsing and weekly buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly 'yyyy-MM-dd HH:mm:ss': four-digit year, two-digit fields, no leap second.
_DATE_TEXT = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"


def parse_game_time(col: Column | str) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss' to a timestamp without zone; null when it does not parse.

    Built from the text's fields, so the result never depends on the session time zone
    and a wall-clock time inside a daylight-saving gap is kept as written.
    """
    c = F.col(col) if isinstance(col, str) else col
    fields = [F.substring(c, start, length).try_cast("int") for start, length in
              ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    return F.when(c.rlike(_DATE_TEXT), F.try_make_timestamp_ntz(*fields))


def week_end(col: Column | str) -> Column:
    """The first Friday strictly after the calendar date: weeks run Friday to Thursday."""
    c = F.col(col) if isinstance(col, str) else col
    return F.next_day(F.to_date(c), "Fri")


def week_label(col: Column | str) -> Column:
    """A week end written as month and day, 'MM-dd', for display only."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "MM-dd")

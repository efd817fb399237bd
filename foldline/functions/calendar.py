"""Calendar features for local timestamps (``timestamp_ntz``), independent of the session time zone."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldline.functions.columns import ColumnOrName, as_column, name_at, quoted

SECONDS_PER_DAY = 86_400
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SEASONS = ("Winter", "Spring", "Summer", "Fall")

# SQL templates over a timestamp and its date. Monday is weekday 0 and weeks are ISO weeks.
_CALENDAR_PART_SQL = {
    "hour": "hour({time})",
    "dayofweek": "weekday({day})",
    **{
        field: field + "({day})"
        for field in (
            "quarter",
            "month",
            "year",
            "dayofyear",
            "dayofmonth",
            "weekofyear",
        )
    },
}
_CALENDAR_FLAG_SQL = {
    "is_weekend": "weekday({day}) >= 5",
    "is_month_start": "dayofmonth({day}) = 1",
    "is_month_end": "{day} = last_day({day})",
    "is_quarter_start": "dayofmonth({day}) = 1 AND month({day}) % 3 = 1",
    "is_quarter_end": "{day} = last_day({day}) AND month({day}) % 3 = 0",
    "is_year_start": "dayofyear({day}) = 1",
    "is_year_end": "dayofmonth({day}) = 31 AND month({day}) = 12",
}
# Cyclical encodings are rounded to nine decimal places; adding zero normalizes -0.0 to 0.0.
_CYCLICAL_SQL = {
    f"{func}_{field}": f"rint({func}(2 * pi() * {_CALENDAR_PART_SQL[field]} / {period}) * 1e9) / 1e9 + 0"
    for field, period in (("hour", 24), ("dayofweek", 7), ("month", 12))
    for func in ("sin", "cos")
}
_FEATURE_SQL = _CALENDAR_PART_SQL | _CALENDAR_FLAG_SQL | _CYCLICAL_SQL
CALENDAR_FEATURES = tuple(_FEATURE_SQL)

# Matches exactly yyyy-MM-dd HH:mm:ss. Year 0000 is rejected because the calendar has no year 0.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_local_time(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string, returning null for other formats and invalid timestamps."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def local_time_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from a string such as ``2015-01-01`` or ``2015-01-01 06:00:00``."""
    return F.lit(text).cast("timestamp_ntz")


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Return whole wall-clock seconds since 1970-01-01 00:00:00, treating every day as 86,400 seconds."""
    return (as_column(ts) - local_time_literal("1970-01-01")).cast("bigint")


def time_of_day(ts: ColumnOrName) -> Column:
    """Return the interval since midnight."""
    return as_column(ts) - as_column(ts).cast("date").cast("timestamp_ntz")


def truncate_to_hour(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return as_column(ts).cast("date").cast("timestamp_ntz") + F.hour(ts).cast(
        "interval hour"
    )


def _render_sql(template: str, ts: str) -> str:
    return template.format(time=quoted(ts), day=f"date({quoted(ts)})")


def calendar_parts(ts: str) -> dict[str, Column]:
    """Extract eight calendar fields, from hour to year."""
    return {
        name: F.expr(_render_sql(template, ts))
        for name, template in _CALENDAR_PART_SQL.items()
    }


def calendar_flags(ts: str) -> dict[str, Column]:
    """Flag weekends and the first and last day of the month, quarter and year. Flags apply to the whole day."""
    return {
        name: F.expr(_render_sql(template, ts))
        for name, template in _CALENDAR_FLAG_SQL.items()
    }


def cyclical_encode(value: ColumnOrName, period: float) -> tuple[Column, Column]:
    """Encode a periodic value as sine and cosine so that, for example, hour 23 is adjacent to hour 0."""
    angle = as_column(value) * math.tau / period
    return F.sin(angle), F.cos(angle)


def calendar_features(ts: str) -> dict[str, Column]:
    """Build the 21 forecasting features: calendar fields, flags, and cyclical hour, weekday and month encodings."""
    return {
        name: F.expr(_render_sql(template, ts))
        for name, template in _FEATURE_SQL.items()
    }


def calendar_feature_array(ts: str) -> Column:
    """Return the 21 calendar features as an array of doubles."""
    return F.expr(
        f"array({', '.join(f'double({_render_sql(template, ts)})' for template in _FEATURE_SQL.values())})"
    )


def season_rank(ts: ColumnOrName) -> Column:
    """Return the season index: 0 for December to February, then 1, 2 and 3 for the following three-month periods."""
    return (F.month(as_column(ts).cast("date")) % 12 / 3).cast("int")


def day_and_season(ts: ColumnOrName) -> dict[str, Column]:
    """Return the English weekday and season names, plus the season rank as a sort key."""
    rank = season_rank(ts)
    return {
        "day_name": name_at(DAY_NAMES, F.weekday(as_column(ts).cast("date"))),
        "season": name_at(SEASONS, rank),
        "season_rank": rank,
    }

"""Invoice date parsing and formatting. Timestamps are timezone-naive and independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_PATTERN = r"\d\d?:\d\d?(?::\d\d?)?"
_YEAR = r"(?!0000)\d{4}"
# M/d/yyyy H:mm[:ss] and yyyy-M-d[ H:mm[:ss]]; the latter also accepts a T separator. Leading zeros are optional.
_FIXED_FORMATS = rf"\A(?:\d\d?/\d\d?/{_YEAR} {_TIME_PATTERN}|{_YEAR}-\d\d?-\d\d?(?:[ T]{_TIME_PATTERN})?)\z"

MONTHS = "january february march april may june july august september october november december".split()

_MONTH_NAME = "|".join([*MONTHS, "sept", *(month[:3] for month in MONTHS)])
_DAY = r"(\d\d?)(?:st|nd|rd|th)?"
# Optional time suffix, capturing hour, minute, second and am/pm. An hour without minutes requires am or pm.
_FREE_FORM_TIME = r"(?:(?:t|,? +(?:at +)?)(\d\d?)(?=:| *[ap])(?::(\d\d?))?(?::(\d\d?)(?:\.\d+)?)? *([ap]m)?z?)?"
# Free-form layouts in priority order, each with its date regex and capture group indices for year, month and day.
FREE_FORM_LAYOUTS = {
    "day month-name year": (rf"{_DAY}[ .-]*({_MONTH_NAME})[ .,-]*({_YEAR})", (3, 2, 1)),
    "month-name day year": (rf"({_MONTH_NAME})[ .-]*{_DAY}[ ,-]+({_YEAR})", (3, 1, 2)),
    "year/month/day": (rf"({_YEAR})[/.-](\d\d?)[/.-](\d\d?)", (1, 2, 3)),
    "month/day/year": (rf"(\d\d?)[/.-](\d\d?)[/.-]({_YEAR})", (3, 1, 2)),
    "day/month/year": (rf"(\d\d?)[/.-](\d\d?)[/.-]({_YEAR})", (3, 2, 1)),
    "yearmonthday": (rf"({_YEAR})(\d\d)(\d\d)", (1, 2, 3)),
}
_PLAIN_MONTH = "|".join([*MONTHS, *(month[:3] for month in MONTHS)])
_PLAIN_DAYS = [
    *(
        rf"{_YEAR}[{sep}]\d\d?[{sep}]\d\d?|\d\d?[{sep}]\d\d?[{sep}]{_YEAR}"
        for sep in "/.-"
    ),
    *(rf"\d\d?{sep}(?:{_PLAIN_MONTH}){sep}{_YEAR}" for sep in (" +", "-")),
    rf"(?:{_PLAIN_MONTH}) +\d\d?,? +{_YEAR}",
]
# Strict subset of the free-form layouts: consistent separators, and no weekday, ordinal or hour without minutes.
_PLAIN_LAYOUTS = (
    rf"(?i)\A(?:{'|'.join(_PLAIN_DAYS)})(?:(?: +|t){_TIME_PATTERN}(?: *[ap]m)?)?\z"
)


def fixed_format_date(text: Column) -> Column:
    """Parse trimmed ``text`` as a timestamp in an export format; return null for other formats or invalid dates."""
    month_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    year_time = F.substring_index(text, "/", -1)
    reordered = F.concat(
        F.substring(year_time, 1, 4),
        F.lit("-"),
        month_day,
        F.substr(year_time, F.lit(5)),
    )
    year_first = F.when(text.contains("/"), reordered).otherwise(text)
    return F.when(text.rlike(_FIXED_FORMATS), year_first.try_cast("timestamp_ntz"))


def parse_free_form_date(text: Column) -> Column:
    """Parse a free-form date into a struct of ``layout`` and ``date``, or null if no layout yields a valid date.

    As in the fixed formats, numeric dates are parsed month-first; day-first is used only if that is invalid.
    """
    candidates = []
    for layout, (date_pattern, groups) in FREE_FORM_LAYOUTS.items():
        pattern = rf"(?i)\A(?:(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*,? +)?{date_pattern}{_FREE_FORM_TIME}\z"
        # Extract all seven groups in a canonical order with one replacement; unmatched groups are empty.
        replacement = "|".join(f"${group}" for group in (*groups, 4, 5, 6, 7))
        parts = F.split(F.lower(F.regexp_replace(text, pattern, replacement)), r"\|")
        candidates.append(
            F.when(text.rlike(pattern), _build_parse_result(layout, parts))
        )
    return F.coalesce(*candidates)


def any_format_date(text: Column) -> Column:
    """Parse with ``fixed_format_date``, falling back to the free-form layouts."""
    return F.coalesce(fixed_format_date(text), parse_free_form_date(text).date)


def plainly_typed_date(text: Column) -> Column:
    """Parse with ``fixed_format_date``, falling back to the strict subset of the free-form layouts."""
    return F.coalesce(
        fixed_format_date(text),
        F.when(text.rlike(_PLAIN_LAYOUTS), parse_free_form_date(text).date),
    )


def full_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods from ``start`` to ``end``; ``datediff`` counts calendar days instead."""
    return F.date_part(F.lit("DAY"), end - start).cast("int")


def format_to_minute(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm``; ``date_format`` would shift times in the session time zone's DST gap."""
    return F.substring(timestamp.cast("string"), 1, 16)


def _build_parse_result(layout: str, parts: Column) -> Column:
    """Build a (``layout``, ``date``) struct, or null if invalid. The lambda ensures ``parts`` is evaluated once."""
    parsed = F.transform(
        F.array(parts),
        lambda x: F.struct(F.lit(layout).alias("layout"), _build_timestamp(x)),
    )
    return F.get(F.filter(parsed, lambda result: result.date.isNotNull()), 0)


def _parse_number(part: Column) -> Column:
    """Cast a numeric part to int. Names and empty strings return null without a cast, as failed casts are very slow."""
    return F.when((part >= "0") & (part < ":"), part.cast("int"))


def _build_timestamp(parts: Column) -> Column:
    """Build a timestamp from year, month, day, hour, minute, second and am/pm strings, some of which may be empty."""
    year, month, day, hour, minute, second = (
        _parse_number(parts[index]) for index in range(6)
    )
    month_from_name = F.array_position(
        F.lit([name[:3] for name in MONTHS]), F.substring(parts[1], 1, 3)
    )
    pm_offset = F.when(parts[6] == "pm", 12).otherwise(0)
    zero = F.lit(0)
    hour = F.when(parts[6] == "", F.coalesce(hour, zero)).when(
        hour.between(1, 12), hour % 12 + pm_offset
    )
    month = F.when(month.isNull(), month_from_name.cast("int")).when(month <= 12, month)
    time_parts = (hour, F.coalesce(minute, zero), F.coalesce(second, zero))
    return F.try_make_timestamp_ntz(year, month, day, *time_parts).alias("date")

"""Parse opening hours such as ``L-V: 07:00-14:00 Y 16:00-21:00; S-D: 24H``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source's weekday codes, Monday to Sunday.
WEEKDAYS = "LMXJVSD"

_DAY_MINUTES = 24 * 60
_WEEK_MINUTES = 7 * _DAY_MINUTES

_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SPAN_PATTERN = rf"{_TIME_PATTERN}-{_TIME_PATTERN}"
_CLAUSE_PATTERN = rf"\A[{WEEKDAYS}](?:-[{WEEKDAYS}])?: (?:24H|{_SPAN_PATTERN}(?: Y {_SPAN_PATTERN})*+)\z"


def weekly_open_minutes(schedule: Column) -> Column:
    """Return the minutes open per week for an uppercase schedule, or null if any part is invalid.

    A span that ends at or before its start time continues into the next day. Sunday wraps to
    Monday, and overlaps are counted once.
    """
    clauses = F.split(schedule, "; ")
    spans = F.flatten(F.transform(clauses, _clause_spans))
    return F.when(F.forall(clauses, _is_valid_clause), _covered_minutes(spans))


def _weekday_at(clause: Column, position: int) -> Column:
    return F.position(F.substring(clause, position, 1), F.lit(WEEKDAYS)) - 1


def _has_day_range(clause: Column) -> Column:
    return F.substring(clause, 2, 1) == "-"


def _is_valid_clause(clause: Column) -> Column:
    is_ascending = _weekday_at(clause, 1) < _weekday_at(clause, 3)
    return clause.rlike(_CLAUSE_PATTERN) & (~_has_day_range(clause) | is_ascending)


def _clause_spans(clause: Column) -> Column:
    """Expand a clause into one span per weekday and time range."""
    first_day = _weekday_at(clause, 1)
    last_day = F.when(_has_day_range(clause), _weekday_at(clause, 3)).otherwise(
        first_day
    )
    times = F.replace(
        F.substring_index(clause, ": ", -1), F.lit("24H"), F.lit("00:00-00:00")
    )
    return F.flatten(
        F.transform(
            F.sequence(first_day, last_day),
            lambda day: F.transform(
                F.split(times, " Y "), lambda text: _span(day, text)
            ),
        )
    )


def _span(day: Column, text: Column) -> Column:
    """Parse ``HH:MM-HH:MM`` on a weekday into start and end minutes since Monday 00:00."""

    def parse_minute_of_week(position: int) -> Column:
        hours = F.substring(text, position, 2)
        minutes = F.substring(text, position + 3, 2)
        return day * _DAY_MINUTES + hours.cast("int") * 60 + minutes.cast("int")

    start = parse_minute_of_week(1)
    end = parse_minute_of_week(7)
    overnight_offset = F.when(end <= start, _DAY_MINUTES).otherwise(0)
    return F.struct(start.alias("start"), (end + overnight_offset).alias("end"))


def _covered_minutes(spans: Column) -> Column:
    """Compute the length of the union of the spans in a single sorted pass.

    The accumulator starts with the minutes that wrap from Sunday into Monday.
    """

    def make_state(total: Column, covered_until: Column) -> Column:
        return F.struct(total.alias("total"), covered_until.alias("reached"))

    def merge_span(acc: Column, span: Column) -> Column:
        covered_until = F.greatest(
            acc["reached"], F.least(span["end"], F.lit(_WEEK_MINUTES))
        )
        added_minutes = covered_until - F.greatest(acc["reached"], span["start"])
        return make_state(acc["total"] + added_minutes, covered_until)

    carryover = F.greatest(F.array_max(spans["end"]) - _WEEK_MINUTES, F.lit(0))
    return F.aggregate(
        F.sort_array(spans), make_state(carryover, carryover), merge_span
    )["total"].cast("bigint")

"""Per-key state transition functions for :func:`beatbook.streaming.state.apply_with_state`.

Each function takes the current state (None for a new key) and the key's new rows, and returns the
updated state and the rows to emit. Timestamps are integer microseconds.
"""

import sys
from collections import Counter
from collections.abc import Iterable

from pyspark import cloudpickle

from beatbook.functions.times import MICROSECONDS_PER_SECOND, SECONDS_PER_DAY

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MATCH_WINDOW_MICROS = 60 * MICROSECONDS_PER_SECOND
BURST_GAP_MICROS = SECONDS_PER_DAY * MICROSECONDS_PER_SECOND

TransitionResult = tuple[tuple, list[tuple]]


def move_to_latest_type(
    state: tuple | None, messages: Iterable[tuple]
) -> TransitionResult:
    """Track an incident's latest type. The state is its latest message: send order and type.

    Emits count deltas: ``(type, 1)`` for the new type and ``(type, -1)`` for the one it replaces.
    """
    latest = max(messages)
    if state is None:
        return latest, [(latest[-1], 1)]
    latest = max(latest, tuple(state))
    return latest, [] if latest[-1] == state[-1] else [(state[-1], -1), (latest[-1], 1)]


def match_types_and_flags(
    state: tuple | None, sightings: Iterable[tuple]
) -> TransitionResult:
    """Emit each ``(type, flag)`` pair sent within the match window of each other.

    The state holds the first and last send time of each type and flag per minute. Messages in the
    same minute always match, and adjacent minutes are compared by their closest timestamps, so each
    type entry is checked against at most six flag entries.
    """
    time_ranges: dict[tuple, tuple[int, int]] = {}
    for entries in (state[0] if state else (), sightings):
        for minute, is_flag, value, first, last in entries:
            existing = time_ranges.get((minute, is_flag, value), (first, last))
            time_ranges[minute, is_flag, value] = min(first, existing[0]), max(
                last, existing[1]
            )
    matches = {
        (value, flag)
        for (minute, is_flag, value), (first, last) in time_ranges.items()
        if not is_flag
        for flag in ("true", "false")
        for flag_minute in (minute - 1, minute, minute + 1)
        if (flag_range := time_ranges.get((flag_minute, True, flag)))
        and first - MATCH_WINDOW_MICROS <= flag_range[1]
        and flag_range[0] <= last + MATCH_WINDOW_MICROS
    }
    return ([(*key, *time_range) for key, time_range in time_ranges.items()],), list(
        matches
    )


def link_bursts(state: tuple | None, new_runs: Iterable[tuple]) -> TransitionResult:
    """Sessionize a block's events. The state holds its runs as ``(start, end, event count)``.

    Runs are more than a day apart, so the date range bounds the state size. Emits new or extended
    bursts, and retracts those merged into an earlier burst by emitting them with a count of 0.
    """
    old_runs = {tuple(run) for run in state[0]} if state else set()
    runs: list[tuple] = []
    for start, end, count in sorted([*old_runs, *new_runs]):
        if runs and start - runs[-1][1] <= BURST_GAP_MICROS:
            runs[-1] = runs[-1][0], max(end, runs[-1][1]), count + runs[-1][2]
        else:
            runs.append((start, end, count))
    updates = {
        start: (end, 0) for start, end, count in old_runs - set(runs) if count > 1
    }
    updates |= {
        start: (end, count) for start, end, count in set(runs) - old_runs if count > 1
    }
    return (runs,), [(start, *rest) for start, rest in updates.items()]


def pass_records(state: tuple | None, additions: Iterable[tuple]) -> TransitionResult:
    """Detect months whose count exceeds a block's record high.

    The state holds the record high (0 if there is none) and the count for each live month. Each
    addition is ``(month, count, record_high)``. Emits ``(month, count, record_high, newly exceeded)``
    for each month whose count increased and is above the record high.
    """
    record_high, counts = (
        (state[0], Counter(dict(state[1]))) if state else (0, Counter())
    )
    old_counts = Counter(counts)
    for month, count, reported_high in additions:
        record_high = max(record_high, reported_high)
        counts[month] += count
    record_months = [
        month for month in counts - old_counts if 0 < record_high < counts[month]
    ]
    output_rows = [
        (month, counts[month], record_high, old_counts[month] <= record_high)
        for month in record_months
    ]
    return (record_high, list((+counts).items())), output_rows

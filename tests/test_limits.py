"""Boundary tests for the jobs, using synthetic rows and hand-computed expected results."""

import json
import random
from datetime import date, datetime, timedelta

import pytest

from beatbook.catalog import JOBS
from beatbook.schema import DATE_TOPIC, FLAG_TOPIC, RECORD_TOPIC, TYPE_TOPIC
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_incident,
    make_message,
    write_tables,
)

START = datetime(2018, 6, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: JOBS[name](spark, write_tables(tmp_path, **tables))


def after_start(**duration: float) -> datetime:
    return START + timedelta(**duration)


def test_near_repeat_is_within_200_metres_and_1_to_7_calendar_days_later(run):
    cases = {
        "200 m": (120, 160, after_start(days=1), 1),
        "just over": (120, 161, after_start(days=1), 0),
        "201 m": (-201, 0, after_start(days=1), 0),
        "same date": (0, 0, after_start(hours=23), 0),
        "7 dates": (0, -200, after_start(days=7, hours=23), 1),
        "8 dates": (0, 0, after_start(days=8), 0),
    }
    events = [(primary_type, 0, 0, START) for primary_type in cases]
    events += [
        (primary_type, dx, dy, time)
        for primary_type, (dx, dy, time, _) in cases.items()
    ]
    rows = [
        make_incident(
            incident_id,
            primary_type=primary_type,
            x_coord=799 + dx,
            y_coord=dy,
            occurred_at=time,
        )
        for incident_id, (primary_type, dx, dy, time) in enumerate(events)
    ]
    expected = [
        (primary_type, 2018, 2, repeats, 50.0 * repeats)
        for primary_type, (*_, repeats) in cases.items()
    ]
    assert_rows_equal(run("near_repeat_share", incidents=rows), expected)


def test_near_repeat_requires_current_complete_incident_within_radius(run):
    def make_theft(
        incident_id: int | None, x: int | None, y: int, day: int, **overrides
    ) -> dict:
        fields = {"x_coord": x, "y_coord": y, "occurred_at": after_start(days=day)}
        return make_incident(incident_id, primary_type="THEFT", **fields) | overrides

    # Incident 3 is within range of the bounding box of incidents 1 and 2, but not of either point.
    rows = [
        make_theft(1, 1, 199, 0),
        make_theft(2, 199, 1, 0),
        make_theft(3, -10, -10, 1),
    ]
    rows += [make_theft(4, 399, 1, 1)] * 2 + [make_theft(None, 399, 1, 1)] * 2
    rows += [
        make_theft(5, 2**63 - 1, -(2**63), 0),
        make_theft(6, 2**63 - 201, -(2**63), 7),
    ]
    # None of these rows makes incident 3 a near repeat.
    rows += [
        make_theft(7, -10, -10, 0),
        make_theft(7, None, -10, 0, updated_at=datetime(2021, 1, 1)),
    ]
    rows += [
        make_theft(8, -10, -10, 0, primary_type=None),
        make_theft(9, -10, -10, 0, occurred_at=None),
    ]
    rows += [make_theft(10, 0, 0, 0)]
    assert_rows_equal(
        run("near_repeat_share", incidents=rows), [("THEFT", 2018, 7, 3, 300 / 7)]
    )


def test_near_repeats_match_across_tile_boundaries_on_both_sides_of_zero(run, tmp_path):
    randint = random.Random(1).randint
    rows = [
        make_incident(
            incident_id,
            primary_type=f"T{spread}",
            x_coord=randint(-spread, spread),
            y_coord=randint(-spread, spread),
            occurred_at=datetime(1970, 1, 1) + timedelta(days=randint(-days, days)),
        )
        for incident_id, (spread, days) in enumerate([(1_000, 60), (2_000, 1)] * 600)
    ]
    assert_matches_sql(
        run("near_repeat_share", incidents=rows), "near_repeat_share", str(tmp_path)
    )


def test_domestic_lookback_window_is_30_days_inclusive(run):
    times = [START, START, after_start(days=30), after_start(days=30, microseconds=1)]
    rows = [
        make_incident(n, block="A", domestic=True, occurred_at=time)
        for n, time in enumerate(times)
    ]
    result_df = run("repeat_domestic_incidents", incidents=rows).drop(
        "block", "occurred_at"
    )
    assert_rows_equal(
        result_df,
        [(0, None, None, 0), (1, 0, 0, 0), (2, 1, 2_592_000, 2), (3, 2, 0, 1)],
    )


def test_flag_and_type_messages_join_within_60_seconds_inclusive(run):
    lags = {"1": -61, "2": -60, "3": 60, "4": 60.000001, "5": 61}
    messages = [(TYPE_TOPIC, key, f"T{key}", 0) for key in lags]
    messages += [(FLAG_TOPIC, key, "true", lag) for key, lag in lags.items()]
    messages += [(FLAG_TOPIC, "5", "false", 0), (FLAG_TOPIC, "3", "false", 1)]
    messages += [(TYPE_TOPIC, "6", "T3", -60), (FLAG_TOPIC, "6", "false", 0)]
    rows = [
        make_message(topic, offset, key, value, sent_at=after_start(seconds=lag))
        for offset, (topic, key, value, lag) in enumerate(messages)
    ]
    expected = [("T2", 1, 1, 100.0), ("T3", 2, 1, 50.0), ("T5", 1, 0, 0.0)]
    assert_rows_equal(run("stream_domestic_by_type", topic_messages=rows), expected)


def test_weekly_window_includes_seventh_day_and_excludes_eighth(run):
    times = [START, after_start(days=6, hours=23, minutes=59), after_start(days=7)]
    values = [
        json.dumps({"block": "A", "occurred_at": time.isoformat()}) for time in times
    ]
    rows = [
        make_message(RECORD_TOPIC, offset, "1", value)
        for offset, value in enumerate(values)
    ]
    totals = enumerate([1] * 6 + [2] * 7 + [1], -6)
    expected = [
        (after_start(days=start).date(), 1, "A", total) for start, total in totals
    ]
    assert_rows_equal(run("stream_weekly_top_blocks", topic_messages=rows), expected)


def test_daily_z_score_requires_28_day_baseline_with_nonzero_variance(run):
    days = [*range(29), 28, 29]
    rows = [
        make_incident(n, district="1", occurred_at=after_start(days=day))
        for n, day in enumerate(days)
    ]
    result_df = run("district_daily_trend", incidents=rows).drop("district")
    expected = [
        (date(2018, 6, 28), 1, 7, None, None),
        (date(2018, 6, 29), 2, 8, 1.0, None),
        (date(2018, 6, 30), 1, 8, 29 / 28, -(27**-0.5)),
    ]
    assert_rows_equal(result_df.filter("day >= '2018-06-28'"), expected)


def test_year_over_year_change_requires_count_in_preceding_year(run):
    year_type_pairs = [(2015, "A"), (2015, "A"), (2016, "A"), (2016, None), (2018, "A")]
    rows = [
        make_incident(1, occurred_at=datetime(y, 1, 1), primary_type=primary_type)
        for y, primary_type in year_type_pairs
    ]
    expected = [
        (2015, "A", 2, 100.0, 1, None),
        (2015, None, 0, 0.0, 2, None),
        (2016, "A", 1, 50.0, 1, -50.0),
        (2016, None, 1, 50.0, 1, None),
        (2018, "A", 1, 100.0, 1, None),
        (2018, None, 0, 0.0, 2, None),
    ]
    assert_rows_equal(run("type_trend_by_year", incidents=rows), expected)


def test_cube_distinguishes_null_type_from_subtotal(run):
    rows = [
        make_incident(1, primary_type="A", arrest=False, domestic=n == 0)
        for n in range(32)
    ]
    result_df = run("incident_cube", incidents=[*rows, make_incident(2)]).drop(
        "year", "district"
    )
    expected = [(level, "A", 32, 0, 3.13) for level in (0, 1, 4, 5)]
    expected += [(level, None, 1, 1, None) for level in (0, 1, 4, 5)]
    expected += [(level, None, 33, 1, 3.13) for level in (2, 3, 6, 7)]
    assert_rows_equal(result_df, expected)


def test_hotspot_threshold_is_150_percent_of_mean_inclusive(run):
    counts = {(-1, -1): 3, (199, 0): 3, (400, 0): 3, (200, 0): 2}
    counts |= {(5_000, y): 1 for y in (0, 200, 400)}
    rows = [
        make_incident(1, x_coord=x, y_coord=y)
        for (x, y), n in counts.items()
        for _ in range(n)
    ]
    expected = [
        (-1, -1, 3, -1, -1, 2, 6),
        (0, 0, 3, -1, -1, 2, 6),
        (2, 0, 3, 2, 0, 1, 3),
    ]
    assert_rows_equal(run("hotspot_areas", incidents=rows), expected)


def test_reports_link_transitively_ignoring_empty_and_superseded_values(run):
    event = {"block": "A", "occurred_at": START, "iucr": "1"}
    rows = [
        make_incident(9, case_number="X"),
        make_incident(4, case_number="X", **event),
    ]
    rows += [
        make_incident(7, case_number="Y", **event),
        make_incident(2, case_number="Y"),
    ]
    rows += [
        make_incident(n, case_number="", block="A", occurred_at=START) for n in (20, 21)
    ]
    rows += [make_incident(20, case_number="X", updated_at=START)]
    assert_rows_equal(
        run("linked_report_groups", incidents=rows), [(n, 2, 4) for n in (2, 4, 7, 9)]
    )


@pytest.mark.parametrize(
    ("baskets", "expected"), [(50, [("A|B", 2, 1, 1.0)]), (51, [])]
)
def test_frequent_type_sets_require_at_least_2_percent_support(run, baskets, expected):
    entries = [(0, "B"), *((block, "A") for block in range(baskets))]
    rows = [
        make_incident(1, block=str(n), primary_type=primary_type, occurred_at=START)
        for n, primary_type in entries
    ]
    assert_rows_equal(run("frequent_type_sets", incidents=rows), expected)


def test_reconciliation_compares_only_latest_message_per_topic(run):
    record = json.dumps({"primary_type": "B", "domestic": True})
    rows = [
        make_message(RECORD_TOPIC, 1, "1", record),
        *[make_message(DATE_TOPIC, 1, "['1'", "x")] * 2,
    ]
    rows += [make_message(TYPE_TOPIC, 1, "1", " 'B'", sent_at=after_start(seconds=1))]
    rows += [
        make_message(TYPE_TOPIC, 2, "1", "A"),
        make_message(FLAG_TOPIC, 1, "1", "false"),
    ]
    rows += [make_message(TYPE_TOPIC, 3, "01", "B")]
    expected = [
        ("1", 1, 1, 2, 1, False, True, False),
        ("01", 0, 0, 1, 0, False, None, None),
    ]
    assert_rows_equal(run("cross_topic_reconciliation", topic_messages=rows), expected)


def test_missing_location_is_imputed_with_smallest_mode(run):
    locations = [(5, 9, "2"), (5, 1, "2"), (0, 0, "1"), (None, 3, None)]
    rows = [
        make_incident(incident_id, block="A", x_coord=x, y_coord=y, district=district)
        for incident_id, (x, y, district) in enumerate(locations)
    ]
    expected = [
        (2, "A", 5, 1, "1", True, False),
        (3, "A", 5, 1, "2", True, True),
        (4, None, None, None, None, False, False),
    ]
    assert_rows_equal(
        run("fill_missing_places", incidents=[*rows, make_incident(4)]), expected
    )


def test_top_10_hit_rate_includes_prior_year_rank_10_and_excludes_rank_11(run):
    entries = [
        *((2017, block) for block in "ABCDEFGHIJK"),
        *((2018, block) for block in "JKKZ"),
    ]
    rows = [
        make_incident(1, block=block, occurred_at=datetime(year, 1, 1))
        for year, block in entries
    ]
    expected = [
        (2018, k, 4, hits, 25.0 * hits, 100.0)
        for k, hits in ((10, 1), (100, 3), (1_000, 3))
    ]
    assert_rows_equal(run("ranking_hit_rate", incidents=rows), expected)


def test_live_count_splits_into_incidents_redeliveries_and_resends(run):
    messages = [(1, "7"), (1, "7"), (2, "['7'"), (3, "8"), (4, None), (5, None)]
    rows = [make_message(TYPE_TOPIC, offset, key, "A") for offset, key in messages]
    assert_rows_equal(
        run("live_count_inflation", topic_messages=rows), [("A", 6, 1, 1, 2, 2, 50.0)]
    )

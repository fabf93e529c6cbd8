"""The emerging hotspot scan detects injected spikes, with few false positives on random noise."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from beatbook.plans.places.emerging import emerging_hotspot_scan, scan_emerging_hotspots
from beatbook.schema import RECORD_SCHEMA
from tests.support import make_df, make_incident, collect_sorted


def test_detects_new_hotspot_but_not_persistent_hotspot_or_regional_trend(spark):
    rng = random.Random(6)
    end = datetime(2019, 12, 31)

    def sample_age_days() -> int:
        return rng.randrange(365 if rng.random() < 0.3 else 1_800)

    events = [
        (rng.randrange(1, 4_000), rng.randrange(4_000), sample_age_days())
        for _ in range(12_000)
    ]
    events += [(500, 500, sample_age_days()) for _ in range(6_000)]
    events += [(3_100, 2_100, rng.randrange(90)) for _ in range(40)]
    events += [(100, 100, -30_000)]
    rows = [
        make_incident(
            incident_id, x_coord=x, y_coord=y, occurred_at=end - timedelta(days=age)
        )
        for incident_id, (x, y, age) in enumerate(events)
    ]
    duplicates = [make_incident(-1, x_coord=900, y_coord=3_500, occurred_at=end)] * 100
    zones_df = scan_emerging_hotspots(make_df(spark, rows + duplicates, RECORD_SCHEMA))
    (hotspot,) = zones_df.filter("significant").collect()
    assert hotspot[:5] == (3_100, 2_100, 200, date(2019, 10, 3), date(2019, 12, 31))

    cell_ages = [age for x, y, age in events if (x // 200, y // 200) == (15, 10)]
    region_ages = [age for *_, age in events if age >= 0] + [0]
    assert hotspot["observed"] == sum(age < 90 for age in cell_ages)
    assert hotspot["expected"] == pytest.approx(
        len(cell_ages) * np.mean(np.array(region_ages) < 90)
    )


def test_zones_exceed_expected_counts_and_do_not_overlap(spark, data_dir):
    zones = emerging_hotspot_scan(spark, data_dir).collect()
    assert all(
        zone["observed"] > zone["expected"] and zone["p_value"] <= 0.05
        for zone in zones
    )
    for index, zone in enumerate(zones):
        for other in zones[:index]:
            distance = max(
                abs(zone[axis] - other[axis]) for axis in ("center_x", "center_y")
            )
            assert 2 * distance >= zone["width_metres"] + other["width_metres"]


def test_adjusted_p_value_corrects_for_multiple_testing_across_zones(spark):
    recent_counts = [19, *[10] * 40, *[9] * 9]
    rows = [
        make_incident(
            100 * zone_index + i,
            x_coord=1_000 * zone_index + 1,
            y_coord=1,
            occurred_at=datetime(2019 if i < count else 2010, 1, 1),
        )
        for zone_index, count in enumerate(recent_counts)
        for i in range(100)
    ]
    incidents_df = make_df(spark, rows, RECORD_SCHEMA)
    scan_options = {"period_days": [30], "radii": [0], "trials": 1_999}
    (hotspot,) = scan_emerging_hotspots(incidents_df, **scan_options).collect()
    binomial_cdf = sum(
        math.comb(100, count) * 0.1**count * 0.9 ** (100 - count) for count in range(19)
    )
    assert hotspot["adjusted_p_value"] == pytest.approx(
        1 - binomial_cdf ** len(recent_counts), abs=0.03
    )
    assert hotspot["p_value"] >= 1 - binomial_cdf and not hotspot["significant"]
    assert collect_sorted(
        scan_emerging_hotspots(incidents_df.repartition(3), **scan_options)
    ) == [tuple(hotspot)]


def test_detects_spike_in_first_two_days_of_month(spark):
    rng, end = random.Random(9), datetime(2020, 1, 2)
    events = [(rng.randrange(1, 4_000), 1, rng.randrange(300)) for _ in range(12_000)]
    events += [(2_100, 1, i % 2) for i in range(100)]
    rows = [
        make_incident(
            incident_id, x_coord=x, y_coord=y, occurred_at=end - timedelta(days=age)
        )
        for incident_id, (x, y, age) in enumerate(events)
    ]
    incidents_df = make_df(spark, rows, RECORD_SCHEMA)
    (hotspot,) = scan_emerging_hotspots(incidents_df).filter("significant").collect()
    assert (hotspot["center_x"], hotspot["period_end"]) == (2_100, end.date())
    before_spike_df = scan_emerging_hotspots(incidents_df, as_of=date(2019, 12, 31))
    assert before_spike_df.filter("significant").isEmpty()

"""Tests for late filings and revisions, using incident histories with known results."""

import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from beatbook.plans.filing.late_arrests import summarize_late_arrests
from beatbook.plans.filing.nowcast import late_filing_nowcast, nowcast_districts
from beatbook.plans.filing.restatements import restate_year_counts
from beatbook.schema import RECORD_SCHEMA
from tests.support import (
    assert_rows_equal,
    query_rows,
    make_df,
    make_incident,
    collect_sorted,
)

TODAY = datetime(2019, 12, 31)


def make_filed_incident(
    incident_id: int, age: int, lag: int, district: str | None = "1"
) -> dict:
    """Build an incident that occurred ``age`` days ago and was filed ``lag`` days later."""
    occurred_at = TODAY - timedelta(days=age)
    updated_at = occurred_at + timedelta(days=lag)
    return make_incident(
        incident_id, occurred_at=occurred_at, updated_at=updated_at, district=district
    )


def test_revised_date_moves_incident_between_published_years(spark):
    def make_version(
        incident_id: int, year: int | None, filed_year: int, month: int = 1
    ) -> dict:
        occurred_at = datetime(year, 1, 1) if year else None
        return make_incident(
            incident_id,
            occurred_at=occurred_at,
            updated_at=datetime(filed_year, month, 1),
        )

    rows = [
        make_version(1, 2010, 2010),
        make_version(1, 2010, 2010),
        make_version(1, 2009, 2012),
    ]
    rows += [
        make_version(2, 1999, 2010),
        make_version(2, 2010, 2010, month=6),
        make_version(2, None, 2013),
    ]
    rows += [
        make_version(3, None, 2010),
        make_version(3, 2010, 2012),
        make_version(4, 2010, 2011),
    ]
    expected = [
        (2009, 2012, 0, 1, 0, 1),
        (2010, 2010, 2, 0, 0, 2),
        (2010, 2011, 1, 0, 0, 3),
        (2010, 2012, 0, 1, 1, 3),
        (2010, 2013, 0, 0, 1, 2),
    ]
    assert_rows_equal(
        restate_year_counts(make_df(spark, rows, RECORD_SCHEMA)), expected
    )


def test_newly_filed_case_does_not_lower_late_arrest_rate(spark):
    def make_version(incident_id: int, days_ago: int, arrest: bool | None) -> dict:
        return make_incident(
            incident_id, arrest=arrest, updated_at=TODAY - timedelta(days=days_ago)
        )

    rows = [
        make_version(1, 50, False),
        make_version(1, 40, True),
        make_version(1, 30, True),
    ]
    rows += [
        make_version(2, 50, False),
        make_version(3, 0, False),
        make_version(4, 9, True),
        make_version(5, 9, None),
    ]
    rates_df = summarize_late_arrests(
        make_df(spark, rows, RECORD_SCHEMA), horizons=[9, 10]
    )
    assert_rows_equal(rates_df, [(None, 9, 3, 0, 0.0), (None, 10, 3, 1, 50.0)])


def test_outlier_filing_date_does_not_shift_nowcast_window_or_censoring_date(spark):
    rows = [
        make_filed_incident(i, 400 + i % 20, 0) | {"arrest": False} for i in range(200)
    ]
    rows += [
        make_filed_incident(19, 419, 15) | {"arrest": True},
        make_filed_incident(-1, -9_000, 0),
    ]
    incidents_df = make_df(spark, rows, RECORD_SCHEMA)
    assert nowcast_districts(incidents_df).agg(F.max("day")).first()[0] == date(
        2018, 11, 26
    )
    assert_rows_equal(
        summarize_late_arrests(incidents_df, horizons=[30]), [(None, 30, 200, 1, 2.0)]
    )


def test_nowcast_is_exact_for_constant_lag_distribution(spark):
    age_lag_pairs = [(age, lag) for age in range(30) for lag in (-1, 0, 1, 5)]
    rows = [
        make_filed_incident(i, age, lag, None)
        for i, (age, lag) in enumerate(age_lag_pairs)
    ]
    rows += [*rows[:9], make_filed_incident(0, 0, 3), make_incident(-1)]
    nowcast_df = nowcast_districts(
        make_df(spark, rows, RECORD_SCHEMA), TODAY.date(), days=6
    )
    expected = [
        (None, TODAY.date() - timedelta(days=age), filed_count, filed_count / 4, 4.0, 4)
        for age, filed_count in enumerate([2, 3, 3, 3, 3, 4])
    ]
    assert_rows_equal(nowcast_df, expected)


def test_nowcast_outperforms_filed_counts_without_lookahead(spark):
    rng = random.Random(8)
    rows = [
        make_filed_incident(
            i, rng.randrange(60), int(rng.expovariate(1 / 4)), rng.choice("1112")
        )
        for i in range(12_000)
    ]
    incidents_df = make_df(spark, rows, RECORD_SCHEMA)
    nowcast_df = nowcast_districts(incidents_df, TODAY.date())
    estimate_error, filed_error = nowcast_df.agg(
        *(F.sum(F.abs(col(name) - col("actual"))) for name in ("estimate", "filed"))
    ).first()
    assert estimate_error < filed_error / 3
    as_of_incidents_df = incidents_df.filter(
        col("updated_at").cast("date") <= TODAY.date()
    )
    as_of_nowcast_df = nowcast_districts(as_of_incidents_df, TODAY.date())
    assert_rows_equal(
        as_of_nowcast_df.drop("actual"), collect_sorted(nowcast_df.drop("actual"))
    )


def test_nowcast_covers_all_recent_incidents_and_is_never_below_filed_count(
    spark, data_dir
):
    nowcast_rows = late_filing_nowcast(spark, data_dir, as_of="2019-12-31").collect()
    ((recent_count,),) = query_rows(
        data_dir,
        """SELECT count(*) FROM (SELECT DISTINCT ON (id) * FROM incidents ORDER BY updated_at)
           WHERE occurred_at::DATE BETWEEN DATE '2019-12-18' AND DATE '2019-12-31'""",
    )
    assert sum(row["actual"] for row in nowcast_rows) == recent_count
    assert all(
        row["filed"] <= min(row["estimate"], row["actual"]) for row in nowcast_rows
    )
    assert all(0 <= row["completeness"] <= 1 for row in nowcast_rows)

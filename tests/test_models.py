"""Tests that models beat their baselines on held-out data and that clustering converges."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from beatbook.plans.models.arrests import ArrestModel, train_and_score_arrests
from beatbook.plans.models.clusters import (
    cluster_blocks_by_type_share,
    cluster_locations,
)
from beatbook.plans.models.domestic import estimate_domestic, impute_domestic
from beatbook.plans.models.forecasts import forecast_blocks, forecast_types
from beatbook.schema import RECORD_SCHEMA
from beatbook.sources.tables import read_incidents
from tests.support import (
    assert_rows_equal,
    query_rows,
    query_pandas_df,
    make_df,
    make_incident,
    collect_sorted,
)


def mean_squared_error(prediction, label) -> float:
    return ((prediction - label.astype(float)) ** 2).mean()


def test_arrest_model_beats_type_rate_baseline_on_held_out_years(
    spark, data_dir, tmp_path
):
    reports = []
    incidents_df = read_incidents(spark, data_dir)
    scores_df = train_and_score_arrests(
        incidents_df, str(tmp_path / "m"), report=reports.append
    )
    current_pdf = query_pandas_df(
        data_dir, "SELECT *, year(occurred_at) AS year FROM (${current_rows})"
    )
    test_pdf = current_pdf[current_pdf["year"] >= 2018]
    scored_pdf = test_pdf.merge(
        scores_df.select("id", "probability").toPandas(), on="id", how="outer"
    )
    assert (
        len(scored_pdf) == len(test_pdf)
        and scored_pdf["probability"].between(0, 1).all()
    )
    labelled_pdf = scored_pdf.dropna(subset="arrest")
    if len(labelled_pdf) >= 1_000:
        train_pdf = current_pdf[current_pdf["year"] < 2018].dropna(subset="arrest")
        type_rates = train_pdf.groupby("primary_type")["arrest"].mean().astype(float)
        baseline = (
            labelled_pdf["primary_type"]
            .map(type_rates)
            .fillna(train_pdf["arrest"].mean())
        )
        predictions = (labelled_pdf["probability"], baseline)
        errors = [
            mean_squared_error(prediction, labelled_pdf["arrest"])
            for prediction in predictions
        ]
        assert errors[0] < errors[1] and all(
            f"{error:.5f}" in reports[0] for error in errors
        )


def test_saved_arrest_model_scores_unseen_inputs_without_labels(spark, tmp_path):
    train_rows = [
        make_incident(
            n,
            primary_type=primary_type,
            arrest=n % 10 < arrests_per_ten,
            occurred_at=datetime(2016, 1, 1),
        )
        for primary_type, arrests_per_ten in (("OFTEN", 9), ("RARELY", 1), ("NEVER", 0))
        for n in range(200)
    ]
    ArrestModel(spark, str(tmp_path / "m"), 2018).train(
        make_df(spark, train_rows, RECORD_SCHEMA)
    )
    primary_types = [" often", "RARELY", "NEVER", "NEW", None]
    test_rows = [
        make_incident(n, primary_type=primary_type)
        for n, primary_type in enumerate(primary_types)
    ]
    saved_model = ArrestModel(spark, str(tmp_path / "m"), 2018)
    scores_df = saved_model.score(
        make_df(spark, test_rows, RECORD_SCHEMA).drop("arrest")
    )
    probabilities = [
        probability
        for _, probability in collect_sorted(scores_df.select("id", "probability"))
    ]
    assert probabilities == pytest.approx([0.9, 0.1, 0, 1 / 3, 1 / 3], abs=0.02)


def test_domestic_imputation_preserves_mean_and_matches_or_beats_type_rate_baseline(
    spark, data_dir
):
    estimates_pdf = (
        impute_domestic(read_incidents(spark, data_dir)).drop("domestic").toPandas()
    )
    current_pdf = query_pandas_df(data_dir, "${current_rows}")
    scored_pdf = current_pdf.merge(estimates_pdf, on="id", how="outer")
    assert (
        len(scored_pdf) == len(current_pdf)
        and scored_pdf["probability"].between(0, 1).all()
    )
    labelled_pdf = scored_pdf.dropna(subset="domestic")
    unlabelled_pdf = scored_pdf[scored_pdf["domestic"].isna()]
    assert (labelled_pdf["filled"] == labelled_pdf["domestic"]).all()
    assert (unlabelled_pdf["filled"] == (unlabelled_pdf["probability"] >= 0.5)).all()
    if len(labelled_pdf):
        labels = labelled_pdf["domestic"].astype(float)
        type_rates = labels.groupby(
            labelled_pdf["primary_type"], dropna=False
        ).transform("mean")
        assert labelled_pdf["probability"].mean() == pytest.approx(labels.mean())
        assert mean_squared_error(
            labelled_pdf["probability"], labels
        ) <= mean_squared_error(type_rates, labels)


def test_domestic_estimates_beat_type_rate_baseline_on_held_out_labels(
    spark, sample_dir
):
    masked_label = when(col("id") % 4 != 0, col("domestic"))
    estimates_df = estimate_domestic(
        read_incidents(spark, sample_dir).withColumn("domestic", masked_label)
    )
    test_pdf = query_pandas_df(
        sample_dir,
        """SELECT id, domestic,
                  avg(domestic::INT) FILTER (id % 4 <> 0) OVER (PARTITION BY primary_type) AS share
           FROM (${current_rows}) WHERE domestic NOT NULL QUALIFY id % 4 = 0 AND share NOT NULL""",
    ).merge(estimates_df.select("id", "probability").toPandas(), on="id")
    model_mse = mean_squared_error(test_pdf["probability"], test_pdf["domestic"])
    baseline_mse = mean_squared_error(test_pdf["share"], test_pdf["domestic"])
    assert model_mse < baseline_mse


def test_monthly_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    counts = query_rows(
        data_dir,
        """SELECT (primary_type, date_trunc('month', occurred_at)::DATE), count(*) FROM incidents
           WHERE primary_type NOT NULL AND occurred_at NOT NULL GROUP BY 1""",
    )
    counts = dict(counts)
    rows = collect_sorted(forecast_types(read_incidents(spark, data_dir)))
    primary_types = {
        primary_type for primary_type, month in counts if month.year < 2019
    }
    keys = sorted(
        (primary_type, date(2019, month, 1))
        for primary_type in primary_types
        for month in range(1, 13)
    )
    assert [row[:3] for row in rows] == [(*key, counts.get(key, 0)) for key in keys]
    assert all(0 <= forecast < np.inf for *_, forecast in rows)
    if sum(actual for _, _, actual, _ in rows) >= 500:
        baseline_errors = [
            abs(actual - counts.get((primary_type, month.replace(2018)), 0))
            for primary_type, month, actual, _ in rows
        ]
        assert sum(abs(actual - forecast) for _, _, actual, forecast in rows) < sum(
            baseline_errors
        )


def test_block_forecast_beats_naive_baseline(spark, data_dir):
    forecast_df = forecast_blocks(read_incidents(spark, data_dir))
    counts = query_rows(
        data_dir,
        """SELECT block, count(*) FILTER (year(occurred_at) = 2018),
                  count(*) FILTER (year(occurred_at) = 2019)
           FROM incidents WHERE block NOT NULL AND arrest IS NOT false
           GROUP BY block HAVING min(year(occurred_at)) < 2019""",
    )
    assert_rows_equal(forecast_df.select("block", "previous", "actual"), counts)
    ranked_pdf = forecast_df.toPandas().sort_values(
        ["forecast", "block"], ascending=[False, True]
    )
    assert (
        list(ranked_pdf["rank"]) == list(range(1, len(ranked_pdf) + 1))
        and (ranked_pdf["forecast"] >= 0).all()
    )
    actual = ranked_pdf["actual"]
    if actual.sum() >= 150:
        assert (ranked_pdf["forecast"] - actual).abs().sum() < (
            ranked_pdf["previous"] - actual
        ).abs().sum()
        assert ranked_pdf["forecast"].sum() == pytest.approx(actual.sum(), rel=0.3)


@pytest.mark.parametrize("forecast", [forecast_types, forecast_blocks])
def test_forecasts_have_no_data_leakage_from_target_year(spark, awkward_dir, forecast):
    incidents_df = read_incidents(spark, awkward_dir)
    train_df = incidents_df.where(F.year("occurred_at") < 2019).repartition(5)
    without_target_year, with_target_year = (
        collect_sorted(forecast(df).drop("actual")) for df in (train_df, incidents_df)
    )
    assert without_target_year == with_target_year


def test_block_forecast_is_robust_to_single_outlier_year(spark):
    years = [*list(range(2010, 2019)) * 10, *[2017] * 5_000]
    rows = [
        make_incident(1, block="A", occurred_at=datetime(year, 5, 1)) for year in years
    ]
    (block,) = forecast_blocks(make_df(spark, rows, RECORD_SCHEMA)).collect()
    assert block["forecast"] == pytest.approx(10)


def test_block_forecast_rises_after_tenfold_increase_in_latest_year(spark):
    steady_years = list(range(2010, 2019)) * 10
    years = {"RISING": steady_years + [2018] * 90, "STEADY": steady_years}
    rows = [
        make_incident(1, block=b, occurred_at=datetime(y, 5, 1))
        for b in years
        for y in years[b]
    ]
    forecast_df = forecast_blocks(make_df(spark, rows, RECORD_SCHEMA)).select(
        "block", "forecast"
    )
    forecasts = dict(collect_sorted(forecast_df))
    assert forecasts["RISING"] > 3 * forecasts["STEADY"] and forecasts["RISING"] > 35


def test_block_clustering_converges_and_saves_centroids(spark, data_dir, tmp_path):
    clusters_pdf = cluster_blocks_by_type_share(
        read_incidents(spark, data_dir), str(tmp_path / "c")
    ).toPandas()
    incidents_pdf = query_pandas_df(
        data_dir, "SELECT block, primary_type FROM incidents"
    ).dropna()
    assert sorted(clusters_pdf["block"]) == sorted(set(incidents_pdf["block"]))
    if clusters_pdf.empty:
        return
    block_counts = (
        incidents_pdf.value_counts().unstack(fill_value=0).loc[clusters_pdf["block"]]
    )
    cluster_counts = block_counts.groupby(clusters_pdf["cluster"].to_numpy()).sum()
    type_shares, centroids = (
        counts.div(counts.sum(axis=1), axis=0)
        for counts in (block_counts, cluster_counts)
    )
    sq_distances = ((type_shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(clusters_pdf)), clusters_pdf["cluster"]
    ]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert list(clusters_pdf["total"]) == list(block_counts.sum(axis=1))
    assert clusters_pdf["distance"].to_numpy() == pytest.approx(
        np.sqrt(assigned_sq_distances)
    )
    assert clusters_pdf["total"] @ sq_distances.min(axis=1) >= 0.99 * (
        clusters_pdf["total"] @ assigned_sq_distances
    )
    saved_rows = collect_sorted(spark.read.parquet(str(tmp_path / "c")))
    assert len(saved_rows) == (centroids > 0).sum().sum()
    assert all(
        share == pytest.approx(centroids.loc[cluster, primary_type])
        for cluster, primary_type, share in saved_rows
    )


def test_each_distinct_type_distribution_gets_one_cluster_when_fewer_than_k(
    spark, tmp_path
):
    types_by_block = {"A": "xyy", "B": "xxxyyyyyy", "C": "x", "D": "z" * 50}
    rows = [
        make_incident(1, block=block, primary_type=primary_type)
        for block, primary_types in types_by_block.items()
        for primary_type in primary_types
    ]
    clusters_df = cluster_blocks_by_type_share(
        make_df(spark, rows, RECORD_SCHEMA), str(tmp_path / "c")
    )
    a, b, c, d = (
        cluster for _, cluster in collect_sorted(clusters_df.select("block", "cluster"))
    )
    assert (
        a == b
        and len({a, c, d}) == 3
        and clusters_df.where("distance > 1e-12").isEmpty()
    )


def test_location_clustering_converges(spark, data_dir):
    clusters_pdf = (
        cluster_locations(read_incidents(spark, data_dir))
        .orderBy("center_no")
        .toPandas()
    )
    locations_sql = (
        "SELECT x_coord, y_coord FROM incidents WHERE x_coord <> 0 OR y_coord <> 0"
    )
    points = query_pandas_df(data_dir, locations_sql).dropna().to_numpy(float)
    if not len(points):
        assert clusters_pdf.empty
        return
    centroids = clusters_pdf[["center_x", "center_y"]].to_numpy()
    assert list(clusters_pdf["center_no"]) == list(range(1, 21))
    assert sorted(set(map(tuple, centroids))) == list(map(tuple, centroids))
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assignments = sq_distances.argmin(axis=1)
    assigned_sq_distances = sq_distances.min(axis=1)
    cluster_masks = [assignments == cluster for cluster in range(20)]
    assert list(clusters_pdf["total"]) == [mask.sum() for mask in cluster_masks]
    assert clusters_pdf["total"].min() >= 1
    mean_sq_distances = [assigned_sq_distances[mask].mean() for mask in cluster_masks]
    assert list(clusters_pdf["mean_squared_distance"]) == pytest.approx(
        mean_sq_distances
    )
    inertia_after_update = sum(
        points[mask].var(axis=0).sum() * mask.sum() for mask in cluster_masks
    )
    assert inertia_after_update >= 0.99 * assigned_sq_distances.sum()


def test_distinct_locations_become_centroids_when_fewer_than_k(spark):
    locations = [(5, 1), (5, 1), (-3, 0), (5, 0), (0, 0), (None, 4)]
    incidents_df = make_df(
        spark,
        [make_incident(1, x_coord=x, y_coord=y) for x, y in locations],
        RECORD_SCHEMA,
    )
    assert collect_sorted(cluster_locations(incidents_df)) == [
        (1, -3, 0, 1, 0),
        (2, 5, 0, 1, 0),
        (3, 5, 1, 2, 0),
    ]

"""Accuracy tests for ML models and sketches, which have no exact expected output."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from frostdock.plans.images.queries import image_acceptance_model
from frostdock.plans.stock.queries import approx_distinct_pallets
from frostdock.plans.wms.sql import COSTED_TASKS, WORKED_TASKS
from frostdock.plans.workforce import profiles
from frostdock.plans.workforce.queries import (
    task_duration_model,
    worker_activity_clusters,
)
from frostdock.sources.schemas import INPUT_SCHEMAS
from tests.building import make_arrow_table, parse_timestamp, make_input_df
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def write_input_table(data_dir, table_name, rows):
    pq.write_table(
        make_arrow_table(INPUT_SCHEMAS[table_name], rows),
        data_dir / f"{table_name}.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["large_dir", "rough_dir"])
def test_pallet_estimates_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    columns = ("plant_id", "license", "lock_datetime")
    licenses = defaultdict(list)
    for plant_id, license_id, locked_at in collect_sorted_rows(
        run_sql("FROM task_history", data_dir), *columns
    ):
        if None not in (plant_id, license_id, locked_at):
            licenses["month", plant_id, locked_at.year, locked_at.month].append(
                license_id
            )
            licenses["plant", plant_id, None, None].append(license_id)
            licenses["total", None, None, None].append(license_id)

    estimates = {
        row[:4]: row[4:]
        for row in collect_sorted_rows(approx_distinct_pallets(spark, data_dir))
    }

    assert estimates.keys() == licenses.keys()
    for group, (task_count, approx_count) in estimates.items():
        exact_count = len(set(licenses[group]))
        assert task_count == len(licenses[group])
        assert abs(approx_count - exact_count) <= 0.05 * exact_count


def test_duration_model_outperforms_per_code_mean_baseline(spark, large_dir):
    train_data = run_sql(
        f"FROM ({WORKED_TASKS}) WHERE lock_datetime < '2022-09-01'", large_dir
    )
    train_data = train_data.to_pandas()
    predictions = task_duration_model(spark, large_dir).toArrow().to_pandas()

    code_means = train_data.groupby("qualifier_type").minutes.mean()
    baseline = predictions.qualifier_type.map(code_means).fillna(
        train_data.minutes.mean()
    )
    model_mae = (predictions.predicted_minutes - predictions.minutes).abs().mean()
    assert (predictions.predicted_minutes >= 0).all()
    assert model_mae < 0.9 * (baseline - predictions.minutes).abs().mean()


def make_task(day, minutes, code="BP", user="ANN"):
    return {
        "customer_id": 1,
        "user_name": user,
        "qualifier_type": code,
        "lock_datetime": parse_timestamp(f"{day} 08:00"),
        "quantity_datetime": parse_timestamp(f"{day} 08:{minutes:02d}"),
    }


def test_duration_model_falls_back_for_unseen_codes_without_label_leakage(
    spark, tmp_path
):
    train_rows = [make_task("2022-08-31", 10), *[make_task("2022-08-31", 20, "PW")] * 2]
    test_rows = [make_task("2022-09-01", 59, code) for code in ("BP", "ZZ", None)]
    predictions_df = task_duration_model(
        spark, write_input_table(tmp_path, "task_history", train_rows + test_rows)
    )
    assert collect_sorted_rows(
        predictions_df, "qualifier_type", "predicted_minutes"
    ) == [
        (None, 20.0),
        ("BP", 10.0),
        ("ZZ", 20.0),
    ]


def test_duration_model_predicts_null_without_training_data(spark, tmp_path):
    data_dir = write_input_table(tmp_path, "task_history", [make_task("2022-09-01", 5)])
    assert collect_sorted_rows(
        task_duration_model(spark, data_dir), "predicted_minutes"
    ) == [(None,)]


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_acceptance_model_auc_meets_layer_confidence_baseline(spark, large_dir):
    labeled_query = "FROM image_tasks WHERE created_date >= '2022-09-15' AND case_count_accepted IN (0, 1)"
    test_data = run_sql(labeled_query, large_dir).to_pandas()
    baseline_auc = area_under_roc(
        test_data.layers_confidence.fillna(0.5), test_data.case_count_accepted == 1
    )

    predictions = image_acceptance_model(spark, large_dir).toArrow().to_pandas()
    predictions = predictions.dropna(subset="case_count_accepted")
    assert len(predictions) == len(test_data)
    assert (
        area_under_roc(
            predictions.accept_probability, predictions.case_count_accepted == 1
        )
        >= baseline_auc
    )


def make_image_analysis(day, label, confidence, **overrides):
    return {
        "created_date": parse_timestamp(day),
        "case_count_accepted": label,
        "layers_confidence": confidence,
    } | overrides


def test_acceptance_model_handles_missing_and_invalid_features_without_label_leakage(
    spark, tmp_path
):
    train_rows = [
        make_image_analysis("2022-09-14", 1, 0.9),
        make_image_analysis("2022-09-14", 0, 0.2),
    ] * 3
    test_rows = [
        make_image_analysis("2022-09-15", 1, None, image_id="unsure"),
        make_image_analysis("2022-09-15", 0, float("nan"), image_id="unsure"),
        make_image_analysis(
            "2022-09-15", 0, 0.95, image_id="sure", top_type="unseen", layers=-3
        ),
    ]
    predictions_df = image_acceptance_model(
        spark, write_input_table(tmp_path, "image_tasks", train_rows + test_rows)
    )
    confident_prob, imputed_prob_a, imputed_prob_b = (
        p
        for _, p in collect_sorted_rows(
            predictions_df, "image_id", "accept_probability"
        )
    )
    assert 0 < imputed_prob_a == imputed_prob_b < confident_prob < 1


def test_acceptance_model_predicts_null_with_single_class_training_data(
    spark, tmp_path
):
    rows = [
        make_image_analysis("2022-09-14", 1, 0.9),
        make_image_analysis("2022-09-15", 0, 0.2),
    ]
    predictions_df = image_acceptance_model(
        spark, write_input_table(tmp_path, "image_tasks", rows)
    )
    assert collect_sorted_rows(predictions_df, "accept_probability") == [(None,)]


def test_workers_are_assigned_to_nearest_centroid(spark, large_dir):
    workers = worker_activity_clusters(spark, large_dir).toArrow()
    expected_query = f"""
        SELECT plant_id, user_name, sum(if(qualifier_type = 'PW', minutes, 0)) / sum(minutes)
        FROM ({COSTED_TASKS}) GROUP BY ALL HAVING sum(minutes) > 0"""
    actual = workers.select(["plant_id", "user_name", "putaway_share"])
    assert_same_rows(actual, run_sql(expected_query, large_dir))

    shares = np.column_stack(
        [workers[name].to_numpy() for name in profiles.SHARE_COLUMNS]
    )
    clusters = workers["cluster"].to_numpy()
    assert np.allclose(shares.sum(axis=1), 1)
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [shares[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assert (
        distances[np.arange(len(shares)), clusters] <= distances.min(axis=1) + 0.001
    ).all()


def test_clustering_handles_fewer_profiles_than_clusters():
    tasks = [
        make_task("2022-09-01", 10, user="A"),
        make_task("2022-09-01", 20, user="B"),
    ]
    tasks += [
        make_task("2022-09-01", 5, "PW", user="C"),
        make_task("2022-09-01", 0, user="idle"),
    ]
    workers_df = profiles.cluster_workers(
        profiles.compute_time_shares(make_input_df("task_history", tasks))
    )
    cluster_a, cluster_b, cluster_c = (
        cluster
        for _, cluster in collect_sorted_rows(workers_df, "user_name", "cluster")
    )
    assert cluster_a == cluster_b != cluster_c

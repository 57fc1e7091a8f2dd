"""Tests that compare approximate aggregates with exact results and evaluate models on held-out data."""

import json
import math
import re
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest

from flawmill.analytics import sketches
from flawmill.ml import descriptions, exploitation, forecast, profiles
from flawmill.plain_sql import render_sql
from tests.brute_force.documents import (
    is_advisory_path,
    normalize_name,
    get_published_documents,
)
from tests.brute_force.warehouse import group_rows
from tests.support import DataSet, assert_same_rows, select_fields, rows_of, utc


def close(estimate, exact):
    return abs(estimate - exact) <= max(0.03 * exact, 1 if exact else 0)


def current(data):
    return data.query(render_sql("current_records"))


def read_report(workspace):
    (report_path,) = Path(workspace.folder).glob("ml/*/*/quality.json")
    return json.loads(report_path.read_text())


def test_vendor_reach_approximates_exact_counts(spark, data):
    rows_by_vendor = group_rows(
        data["year_records"], lambda row: normalize_name(row["impacted_vendor"])
    )
    estimates = rows_of(sketches.approx_vendor_reach(spark, data.folder))
    assert {row["vendor_key"]: row["n_rows"] for row in estimates} == {
        key: len(rows) for key, rows in rows_by_vendor.items() if key
    }
    for estimate in estimates:
        rows = rows_by_vendor[estimate["vendor_key"]]
        products = {
            normalize_name(name)
            for row in rows
            for name in row["impacted_products"] or []
        } - {None}
        versions = {
            version for row in rows for version in row["vulnerable_versions"] or []
        } - {None}
        assert close(
            estimate["approx_advisories"], len({row["cve_id"] for row in rows})
        )
        assert close(estimate["approx_products"], len(products))
        assert close(estimate["approx_versions"], len(versions))


def test_rolling_counts_are_within_tolerance_for_every_calendar_day(spark, data):
    changes = {
        (row["committed_at"].date(), row["cve_id"])
        for row in data["advisory_revisions"]
    }
    estimates = rows_of(sketches.approx_rolling_changed_advisories(spark, data.folder))
    assert len(estimates) == (
        (max(changes)[0] - min(changes)[0]).days + 1 if changes else 0
    )
    for row in estimates:
        for column, days in (("approx_day", 1), ("approx_30_days", 30)):
            assert close(
                row[column],
                len(
                    {
                        cve_id
                        for day, cve_id in changes
                        if 0 <= (row["commit_day"] - day).days < days
                    }
                ),
            )


@pytest.mark.parametrize(
    "job", [sketches.approx_vendor_reach, sketches.approx_rolling_changed_advisories]
)
def test_high_cardinality_estimates_ignore_row_order_and_duplicates(
    spark, tmp_path, job
):
    common_fields = {"impacted_vendor": "Acme", "committed_at": utc("2025-01-01")}
    rows = [{"cve_id": str(number)} | common_fields for number in range(30_000)]
    baseline_df, duplicated_df = (
        job(
            spark,
            DataSet.write(
                tmp_path / name, year_records=table, advisory_revisions=table
            ).folder,
        )
        for name, table in (("once", rows), ("twice", rows[::-1] + rows))
    )
    assert_same_rows(baseline_df.drop("n_rows"), duplicated_df.drop("n_rows"))
    assert close(baseline_df.first()[2], len(rows))


def test_lag_quantile_rank_error_is_within_half_percent(spark, data):
    triaged = [
        row
        for row in data["year_records"]
        if row["published_date"] and row["ssvc_timestamp"]
    ]
    rows_by_year = group_rows(triaged, lambda row: row["published_date"].year)
    estimates = rows_of(sketches.approx_triage_lag_quantiles(spark, data.folder))
    assert {row["year"]: row["n_rows"] for row in estimates} == {
        year: len(rows) for year, rows in rows_by_year.items()
    }
    for row in estimates:
        lags = sorted(
            (r["ssvc_timestamp"] - r["published_date"]) / timedelta(hours=1)
            for r in rows_by_year[row["year"]]
        )
        for percentile in (50, 90, 99):
            low = math.floor((percentile - 0.5) / 100 * len(lags))
            high = math.ceil((percentile + 0.5) / 100 * len(lags))
            assert (
                lags[max(low, 1) - 1] <= row[f"p{percentile}_hours"] <= lags[high - 1]
            )


def test_predicts_probability_for_every_advisory_with_published_date(spark, data):
    predictions = rows_of(exploitation.predict_exploitation(spark, data.folder))
    expected = [
        {
            "cve_id": row["cve_id"],
            "split": "train" if row["published_date"].year < 2025 else "test",
            "label": row["cisa_kev"],
        }
        for row in current(data)
        if row["published_date"]
    ]
    assert_same_rows(
        [select_fields(row, "cve_id", "split", "label") for row in predictions],
        expected,
    )
    assert all(0 <= row["probability"] <= 1 for row in predictions)


def test_exploitation_model_meets_auc_threshold_on_test_split(spark, large, workspace):
    test_rows = rows_of(
        exploitation.predict_exploitation(spark, large.folder, workspace).filter(
            "split = 'test'"
        )
    )
    positive_scores, negative_scores = (
        np.array([row["probability"] for row in test_rows if row["label"] is label])
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.65
    assert read_report(workspace)["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_holdout_labels_do_not_leak_into_model(spark, sample, tmp_path):
    rows = [row for row in current(sample) if row["published_date"]]
    flipped_rows = [
        row | {"cisa_kev": row["cisa_kev"] != (row["published_date"].year >= 2025)}
        for row in rows
    ]
    probabilities = []
    for name, records in (("plain", rows), ("flipped", flipped_rows)):
        predictions_df = exploitation.predict_exploitation(
            spark, DataSet.write(tmp_path / name, year_records=records).folder
        )
        probabilities.append(
            dict(predictions_df.select("cve_id", "probability").collect())
        )
    assert probabilities[0] == pytest.approx(probabilities[1], abs=1e-9)


def test_single_class_training_data_yields_constant_probability(spark, tmp_path):
    rows = [
        {
            "cve_id": str(year),
            "cisa_kev": year == 2025,
            "published_date": utc(f"{year}-01-01"),
        }
        for year in (2023, 2024, 2025)
    ]
    predictions_df = exploitation.predict_exploitation(
        spark, DataSet.write(tmp_path, year_records=rows).folder
    )
    assert [row.probability for row in predictions_df.collect()] == [0.0] * 3


def build_labelled_examples(data, label_column, get_label):
    for document in get_published_documents(data):
        if is_advisory_path(document.path):
            split = (
                "unlabelled"
                if get_label(document) is None
                else "test" if document.path >= "2025" else "train"
            )
            yield {
                "file_path": document.path,
                "split": split,
                label_column: get_label(document),
            }


def test_predicts_score_in_valid_range_for_every_advisory(spark, data):
    def get_known_score(document):
        score = document.score()["base_score"]
        return score if score is not None and 0 <= score <= 10 else None

    predictions_df = descriptions.estimate_missing_scores(spark, data.folder)
    assert_same_rows(
        predictions_df.drop("predicted_score"),
        build_labelled_examples(data, "known_score", get_known_score),
    )
    assert all(0 <= row["predicted_score"] <= 10 for row in rows_of(predictions_df))


@pytest.mark.parametrize("size", ["sample", "large"])
def test_predicted_scores_outperform_mean_baseline(spark, request, workspace, size):
    folder = request.getfixturevalue(size).folder
    splits = group_rows(
        rows_of(descriptions.estimate_missing_scores(spark, folder, workspace)), "split"
    )
    train_mean = fmean(row["known_score"] for row in splits["train"])
    mae = fmean(
        abs(row["known_score"] - row["predicted_score"]) for row in splits["test"]
    )
    assert mae <= 0.8 * fmean(
        abs(row["known_score"] - train_mean) for row in splits["test"]
    )
    assert read_report(workspace)["mean_absolute_error"] == pytest.approx(mae)


def test_predicts_cwe_seen_in_training_for_every_advisory(spark, data):
    predictions_df = descriptions.suggest_weakness_class(spark, data.folder)
    expected = list(
        build_labelled_examples(
            data,
            "known_cwe",
            lambda document: document.weakness()["cwe_number"] or None,
        )
    )
    assert_same_rows(predictions_df.drop("predicted_cwe"), expected)
    assert {row["predicted_cwe"] for row in rows_of(predictions_df)} <= {
        row["known_cwe"] for row in expected if row["split"] == "train"
    }


@pytest.mark.parametrize(("size", "least_accuracy"), [("sample", 0.25), ("large", 0.5)])
def test_cwe_classifier_meets_accuracy_threshold(
    spark, request, workspace, size, least_accuracy
):
    folder = request.getfixturevalue(size).folder
    test_rows = rows_of(
        descriptions.suggest_weakness_class(spark, folder, workspace).filter(
            "split = 'test'"
        )
    )
    accuracy = fmean(row["predicted_cwe"] == row["known_cwe"] for row in test_rows)
    assert accuracy >= least_accuracy
    assert read_report(workspace)["accuracy"] == pytest.approx(accuracy)


@pytest.mark.parametrize(
    ("job", "prediction"),
    [
        (descriptions.estimate_missing_scores, "predicted_score"),
        (descriptions.suggest_weakness_class, "predicted_cwe"),
    ],
)
def test_predictions_are_independent_of_row_order_and_holdout_labels(
    spark, sample, tmp_path, job, prediction
):
    def relabel_test_row(row):
        body = re.sub(r'("baseScore": ?|CWE-)\d+', r"\g<1>1", row["body"] or "")
        return row | {"body": body} if row["file_path"].startswith("2025") else row

    relabelled_data = DataSet.write(
        tmp_path,
        advisory_files=map(relabel_test_row, reversed(sample["advisory_files"])),
    )
    assert_same_rows(
        *(
            job(spark, data.folder).select("file_path", prediction)
            for data in (sample, relabelled_data)
        )
    )


def test_missing_descriptions_fall_back_to_mean_score_and_majority_class(
    spark, tmp_path
):
    def make_file_row(number, score, cwe_id):
        cna = {
            "metrics": [{"cvssV3_1": {"baseScore": score}}],
            "problemTypes": [{"descriptions": [{"type": "CWE", "cweId": cwe_id}]}],
        }
        body = json.dumps(
            {"cveMetadata": {"state": "PUBLISHED"}, "containers": {"cna": cna}}
        )
        return {
            "file_path": f"2024/1xxx/CVE-{number}.json",
            "http_status": 200,
            "body": body,
        }

    data = DataSet.write(
        tmp_path,
        advisory_files=[
            make_file_row(1, 3, "CWE-2"),
            make_file_row(2, 6, "CWE-2"),
            make_file_row(3, 9, "CWE-1"),
        ],
    )
    scores = [
        row.predicted_score
        for row in descriptions.estimate_missing_scores(spark, data.folder).collect()
    ]
    assert scores == pytest.approx([6.0] * 3)
    assert {
        row.predicted_cwe
        for row in descriptions.suggest_weakness_class(spark, data.folder).collect()
    } == {"CWE-2"}


def test_single_vendor_forms_one_cluster(spark, tmp_path):
    rows = [
        {"cve_id": str(number), "cisa_kev": False, "impacted_vendor": "Acme"}
        for number in range(5)
    ]
    vendors_df = profiles.cluster_vendor_profiles(
        spark, DataSet.write(tmp_path, year_records=rows).folder
    )
    assert vendors_df.collect() == [("acme", 0.0, 0.0, 0.0, 0.0, 0)]


def test_vendor_profile_features_match_advisory_proportions(spark, data):
    expected = [
        {
            "vendor_key": key,
            "network_share": fmean(row["attack_vector"] == "NETWORK" for row in rows),
            "no_privilege_share": fmean(
                row["privileges_required"] == "NONE" for row in rows
            ),
            "severe_share": fmean((row["score"] or 0) >= 7 for row in rows),
            "kev_share": fmean(row["cisa_kev"] for row in rows),
        }
        for key, rows in group_rows(current(data), "vendor_key").items()
        if key and len(rows) >= 5
    ]
    assert_same_rows(
        profiles.cluster_vendor_profiles(spark, data.folder).drop("cluster"), expected
    )


@pytest.mark.parametrize("size", ["sample", "large"])
def test_vendor_clusters_are_compact_and_converged(spark, request, workspace, size):
    rows = rows_of(
        profiles.cluster_vendor_profiles(
            spark, request.getfixturevalue(size).folder, workspace
        )
    )
    centroid_rows = rows_of(
        workspace.table("final", "vendor_groups").read().orderBy("cluster")
    )
    points, centroids = (
        np.array([[row[name] for name in profiles.PROFILE_FEATURES] for row in table])
        for table in (rows, centroid_rows)
    )
    cluster_ids = [row["cluster"] for row in rows]
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(cluster_ids) == set(range(5))
    assert (
        squared_distances[range(len(rows)), cluster_ids].sum()
        <= 0.55 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95


def monthly_counts(data):
    rows = [row for row in current(data) if row["published_date"] and row["cwe_number"]]
    return Counter(
        (row["cwe_number"], row["published_date"].date().replace(day=1)) for row in rows
    )


def test_forecasts_three_months_for_every_cwe_with_history(spark, data):
    counts = monthly_counts(data)
    forecast_df = forecast.forecast_weakness_volume(spark, data.folder)
    expected = [
        {
            "cwe_number": cwe,
            "month_start": date(2025, month, 1),
            "n_actual": counts[cwe, date(2025, month, 1)],
        }
        for cwe in {
            cwe for cwe, month_start in counts if month_start < date(2025, 7, 1)
        }
        for month in (7, 8, 9)
    ]
    assert_same_rows(forecast_df.drop("forecast"), expected)
    assert all(0 <= row["forecast"] < math.inf for row in rows_of(forecast_df))


def test_forecast_outperforms_historical_mean_without_data_leakage(
    spark, large, tmp_path
):
    history = {
        key: n for key, n in monthly_counts(large).items() if key[1] < date(2025, 7, 1)
    }
    n_months = len({month for _, month in history})
    means = {
        cwe: sum(map(history.get, keys)) / n_months
        for cwe, keys in group_rows(history, 0).items()
    }
    rows = rows_of(forecast.forecast_weakness_volume(spark, large.folder))
    error = sum(abs(row["forecast"] - row["n_actual"]) for row in rows)
    assert error <= 0.6 * sum(
        abs(means[row["cwe_number"]] - row["n_actual"]) for row in rows
    )

    train_rows = [
        row
        for row in current(large)
        if row["published_date"] and row["published_date"] < utc("2025-07-01")
    ]
    train_only_forecast_df = forecast.forecast_weakness_volume(
        spark, DataSet.write(tmp_path, year_records=train_rows).folder
    )
    assert_same_rows(train_only_forecast_df, [row | {"n_actual": 0} for row in rows])


def test_minority_class_is_predicted_from_distinctive_terms(spark, tmp_path):
    def make_file_row(number):
        label = number % 4
        cwe_id, terms = (
            ("CWE-611", "external entity")
            if number < 20
            else (f"CWE-{label}", f"kind{label} bug")
        )
        cna = {
            "descriptions": [{"value": f"A made-up {terms} in product{number}"}],
            "problemTypes": [{"descriptions": [{"type": "CWE", "cweId": cwe_id}]}],
        }
        body = json.dumps(
            {"cveMetadata": {"state": "PUBLISHED"}, "containers": {"cna": cna}}
        )
        return {
            "file_path": f"{2025 if number < 4 else 2024}/1xxx/CVE-{number}.json",
            "http_status": 200,
            "body": body,
        }

    data = DataSet.write(tmp_path, advisory_files=map(make_file_row, range(8_020)))
    assert (
        descriptions.suggest_weakness_class(spark, data.folder)
        .filter("predicted_cwe != known_cwe")
        .isEmpty()
    )

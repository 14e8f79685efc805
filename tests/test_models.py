"""Tests for model accuracy on the holdout set and for data leakage from it."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import run_sql
from tests.tables import collect_by_key, line, collect_rows, write_star_schema
from tillstar.models.anomalies import unusual_line_scores
from tillstar.models.demand import forecast_seller_units, forecast_units
from tillstar.models.mismatch import mismatch_risk, score_mismatch_risk
from tillstar.models.segments import FEATURES, seller_segments
from tillstar.models.shipping import predict_missing_shipping, suggest_companies
from tillstar.reports.sql import SALES_CTE
from tillstar.sources.tables import read_lines, read_star_schema

HOLDOUT_CONDITION = "sale_date >= '2026-01-01'"


def select(data_dir, query):
    """Run a query against the ``sales`` CTE and return a pandas DataFrame indexed by its first column."""
    return to_indexed_pandas(run_sql(data_dir, f"WITH {SALES_CTE} {query}"))


def to_indexed_pandas(table):
    return table.to_pandas().set_index(table.column_names[0]).sort_index()


def compute_roc_auc(labels, scores):
    positive_count = labels.sum()
    return (scores.rank()[labels].sum() - positive_count * (positive_count + 1) / 2) / (
        positive_count * (~labels).sum()
    )


@pytest.mark.parametrize(
    "job",
    [
        forecast_seller_units,
        mismatch_risk,
        predict_missing_shipping,
        seller_segments,
        unusual_line_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert collect_rows(job(spark, empty_dir)) == []


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_forecast_covers_active_sellers_with_baseline_and_actuals(spark, data_dir):
    forecast = to_indexed_pandas(forecast_seller_units(spark, data_dir).toArrow())
    expected = select(
        data_dir,
        """SELECT seller_id, sum(units) FILTER (sale_date BETWEEN '2025-11-24' AND '2026-01-18') / 56 AS baseline,
                  coalesce(sum(units) FILTER (sale_date = '2026-01-21'), 0) AS wednesday
           FROM sales WHERE units > 0 GROUP BY 1 HAVING baseline > 0""",
    )
    assert forecast.forecast_date.value_counts().to_dict() == {
        date(2026, 1, day): len(expected) for day in range(19, 26)
    }
    wednesday = forecast[forecast.forecast_date == date(2026, 1, 21)]
    assert wednesday.actual_units.to_dict() == expected.wednesday.to_dict()
    assert wednesday.baseline_units.to_dict() == pytest.approx(
        expected.baseline.to_dict()
    )
    assert forecast.forecast_units.between(0, np.inf, "left").all()


def test_forecast_beats_flat_baseline_in_backtest_with_bounded_weekly_error(
    spark, sample_dir
):
    def sum_squared_errors(last_day):
        forecast = to_indexed_pandas(
            forecast_seller_units(spark, sample_dir, last_day=last_day).toArrow()
        )
        errors = forecast[["forecast_units", "baseline_units"]].sub(
            forecast.actual_units.astype(float), axis=0
        )
        return errors.pow(2).sum()

    weekly_sse = pd.DataFrame(
        sum_squared_errors(date(2026, 1, 18) - timedelta(weeks=weeks_ago))
        for weeks_ago in range(8)
    )
    assert weekly_sse.forecast_units.sum() < weekly_sse.baseline_units.sum()
    assert (weekly_sse.forecast_units <= 1.1 * weekly_sse.baseline_units).all()


def test_forecast_learns_level_and_weekly_seasonality_without_leakage(spark, tmp_path):
    days = [date(2026, 1, 18) - timedelta(days=days_ago) for days_ago in range(84)]
    history = [
        line(day, seller=scale, units=scale * (9 if day.weekday() == 5 else 2))
        for day in days
        for scale in (1, 10)
    ]
    lines_df = read_lines(
        spark, write_star_schema(tmp_path, [*history, line("2026-01-19", units=5_000)])
    )

    def forecast_week(df):
        forecast_df = forecast_units(df, days[0]).orderBy("seller_id", "forecast_date")
        return np.reshape(collect_rows(forecast_df, "forecast_units"), (2, 7))

    small, large = forecast_week(lines_df)
    assert (
        small.argmax() == 5
        and small.sum() == pytest.approx(21, rel=0.05)
        and large == pytest.approx(10 * small)
    )
    assert forecast_week(lines_df.where("units < 5000"))[0] == pytest.approx(small)


def test_forecast_uses_full_history(spark, tmp_path):
    def get_max_forecast(name, lines):
        return max(
            collect_rows(
                forecast_seller_units(spark, write_star_schema(tmp_path / name, lines)),
                "forecast_units",
            )
        )

    recent_lines = [line("2026-01-12"), line("2026-01-13")]
    assert get_max_forecast(
        "long", [line("2023-03-04", units=50), *recent_lines]
    ) != pytest.approx(get_max_forecast("short", recent_lines))


def test_mismatch_risk_auc_is_comparable_to_seller_rate_baseline(spark, sample_dir):
    lines = select(
        sample_dir,
        f"SELECT line_id, seller_id, mismatched, {HOLDOUT_CONDITION} AS late FROM sales",
    )
    training = lines[~lines.late]
    holdout = lines[lines.late]
    baseline = holdout.seller_id.map(
        training.groupby("seller_id").mismatched.mean()
    ).fillna(training.mismatched.mean())

    scored = to_indexed_pandas(mismatch_risk(spark, sample_dir).toArrow())
    assert (
        scored.mismatched.equals(holdout.mismatched) and scored.risk.between(0, 1).all()
    )
    assert (
        compute_roc_auc(scored.mismatched, scored.risk)
        > compute_roc_auc(holdout.mismatched, baseline) - 0.02
    )


def test_mismatch_risk_does_not_leak_holdout_totals(spark, awkward_dir):
    lines_df = read_lines(spark, awkward_dir)
    masked_df = lines_df.withColumn(
        "line_total", F.expr(f"IF({HOLDOUT_CONDITION}, 0, line_total)")
    )
    risks = [
        collect_by_key(score_mismatch_risk(df, "2026-01-01"), "line_id", "risk")
        for df in (lines_df, masked_df)
    ]
    assert risks[0] == pytest.approx(risks[1]) and all(
        0 <= risk <= 1 for risk in risks[0].values()
    )


def test_shipping_accuracy_meets_seller_mode_baseline(spark, sample_dir):
    lines = select(
        sample_dir,
        f"""SELECT line_id, seller_id, shipping_company_id AS company,
                   CASE WHEN missing_shipping THEN 'missing' WHEN {HOLDOUT_CONDITION} THEN 'holdout' END AS role
            FROM sales WHERE missing_shipping OR company_name IS NOT NULL""",
    )
    training = lines[lines.role.isna()]
    holdout = lines[lines.role == "holdout"]
    mode_by_seller = training.groupby("seller_id").company.agg(
        lambda companies: companies.mode().min()
    )
    baseline = holdout.seller_id.map(mode_by_seller).fillna(
        training.company.mode().min()
    )

    predictions = to_indexed_pandas(
        predict_missing_shipping(spark, sample_dir).toArrow()
    )
    assert predictions.line_role.equals(lines.role.dropna())
    assert (
        predictions.predicted_company_id.isin(training.company).all()
        and predictions.confidence.between(0, 1).all()
    )
    is_correct = predictions.predicted_company_id[holdout.index] == holdout.company
    assert is_correct.mean() >= (baseline == holdout.company).mean()


def test_shipping_predictions_do_not_leak_holdout_labels(spark, awkward_dir):
    star = read_star_schema(spark, awkward_dir)
    relabelled_company_id = F.expr(
        f"IF({HOLDOUT_CONDITION} AND shipping_company_id <= 6, 6, shipping_company_id)"
    )
    predictions = [
        collect_by_key(
            suggest_companies(lines_df, star.companies, "2026-01-01"),
            "line_id",
            "predicted_company_id",
        )
        for lines_df in (
            star.lines,
            star.lines.withColumn("shipping_company_id", relabelled_company_id),
        )
    ]
    assert predictions[0] == predictions[1] and None not in predictions[0].values()


def test_models_handle_empty_training_set(spark, tmp_path):
    data_dir = write_star_schema(tmp_path, [line("2026-01-05")])
    assert collect_rows(predict_missing_shipping(spark, data_dir)) == [
        (1, "holdout", 1, None, None)
    ]
    assert collect_rows(mismatch_risk(spark, data_dir)) == [(1, False, 0.5)]


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_segments_have_low_within_cluster_variance(spark, data_dir):
    sellers = to_indexed_pandas(seller_segments(spark, data_dir).toArrow())
    features = select(
        data_dir,
        """SELECT seller_id, ln(count(*)) AS log_lines, avg(ln(units)) AS log_units, avg(ln(unit_price)) AS log_price
           FROM sales WHERE units > 0 AND unit_price > 0 GROUP BY 1""",
    )
    pd.testing.assert_frame_equal(sellers[FEATURES], features)
    assert set(sellers.segment) == set(range(5))

    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(sellers.segment).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_distances = distances[range(len(scaled_features)), sellers.segment]
    assert (
        assigned_distances == distances.min(axis=1)
    ).mean() >= 0.95 and assigned_distances.sum() <= 0.5 * scaled_features.size


@pytest.mark.parametrize(
    "prices, segments", [([10], 1), ([10, 10, 10], 1), ([10, 10, 99], 2)]
)
def test_segment_count_is_capped_by_distinct_feature_vectors(
    spark, tmp_path, prices, segments
):
    data_dir = write_star_schema(
        tmp_path,
        [line(seller=seller, price=price) for seller, price in enumerate(prices)],
    )
    assert (
        len(set(collect_rows(seller_segments(spark, data_dir), "segment"))) == segments
    )


def test_injected_anomalies_get_highest_scores(spark, tmp_path):
    rng = Random(8)
    normal_lines = [
        line(
            f"2025-06-02 {rng.randint(10, 16)}:00",
            id_,
            id_,
            1,
            id_ * rng.uniform(9, 11),
            rng.randint(1, 4),
        )
        for id_ in [1] * 9_000 + [20] * 50
    ]
    # Each synthetic anomaly has a correct total, so it passes the rule-based checks.
    anomalies = {
        "price_for_product": line(product=20, seller=20, price=20),
        "units_for_product": line(units=400),
        "hour_for_seller": line("2025-06-02 03:00"),
    }
    scores_df = unusual_line_scores(
        spark,
        write_star_schema(
            tmp_path, [*anomalies.values(), *normal_lines, line(product=7, seller=7)]
        ),
    )
    assert collect_by_key(
        scores_df.where("unusual AND NOT breaks_rules"), "line_id", "reason"
    ) == dict(enumerate(anomalies, 1))


def test_every_line_gets_a_finite_score(spark, awkward_dir):
    scores = to_indexed_pandas(unusual_line_scores(spark, awkward_dir).toArrow())
    assert scores.breaks_rules.equals(
        select(awkward_dir, "SELECT line_id, faulty FROM sales").faulty
    )
    assert scores.score.between(0, np.inf, "left").all()

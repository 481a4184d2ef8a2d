"""Validate fitted models against dense single-node fits, holdout quarters and simulated effects."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, concat, lit, when

from tallyward import jobs, models
from tallyward.models.improvement import estimate_effects, t_critical_value_95
from tallyward.models.peer_groups import CLUSTER_FEATURES, with_clusters
from tallyward.models.refusal import fit_refusal_model
from tallyward.models.regression import PREDICTORS, fit_least_squares
from tallyward.models.severity_effects import NotConvergedError
from tallyward.sources.extracts import Extracts
from tests.support.compare import rows_of, run_named_sql
from tests.support.tables import make_extracts, make_df


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def filled_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_severity_effects_match_penalised_least_squares_solution(spark, data_dir):
    cases = (
        run_named_sql("apr_cases", data_dir)
        .to_pandas()
        .query("scored")
        .dropna(subset="soi_rom_sum")
    )
    expected = {}
    for qtr, qtr_cases in cases.groupby("qtr"):
        coder_dummies, drg_dummies = (
            pd.get_dummies(qtr_cases[name], dtype=float) for name in ("coder_id", "drg")
        )
        design = np.hstack([coder_dummies, drg_dummies])
        severity = qtr_cases["soi_rom_sum"]
        penalty = np.diag(
            [10.0] * coder_dummies.shape[1] + [0.0] * drg_dummies.shape[1]
        )
        for coder, effect in zip(
            coder_dummies,
            np.linalg.solve(design.T @ design + penalty, design.T @ severity),
        ):
            coder_severity = severity[qtr_cases["coder_id"] == coder]
            expected[qtr, coder] = pytest.approx(
                [len(coder_severity), coder_severity.mean(), severity.mean() + effect],
                abs=1e-9,
            )
    assert {
        (qtr, coder): fit
        for qtr, coder, *fit in rows_of(jobs.coder_severity_effects(spark, data_dir))
    } == expected


def test_severity_fit_raises_when_not_converged(spark, small_dir):
    with pytest.raises(
        NotConvergedError, match=r"severity fit of 20\d\d\.\d did not converge"
    ):
        models.coder_severity_effects(
            Extracts.in_folder(spark, small_dir), max_iterations=1
        )


def test_regression_matches_numpy_least_squares(spark, filled_dir):
    coders = run_named_sql("coder_query_context", filled_dir).to_pandas().dropna()
    design = np.column_stack([np.ones(len(coders)), coders[list(PREDICTORS)]])
    severity = coders["mean_severity"]
    estimates, [rss], *_ = np.linalg.lstsq(design, severity)
    r_squared = 1 - rss / ((severity - severity.mean()) ** 2).sum()
    assert {
        term: fit for term, *fit in rows_of(jobs.severity_regression(spark, filled_dir))
    } == {
        term: pytest.approx([estimate, len(coders), r_squared], rel=1e-8)
        for term, estimate in zip(["intercept", *PREDICTORS], estimates)
    }


@pytest.mark.parametrize(
    ("rows", "estimates"),
    [
        ([], [None] * 3),
        ([(1, 2, 3), (2, 1, 4)], [None] * 3),
        ([(x / 10, 0.3 * x + 0.7, x * x) for x in range(9)], [None] * 3),
        ([(x, 0.1, x * x) for x in range(9)], [None] * 3),
        ([(x, x * x, 0.1) for x in range(9)], pytest.approx([0, 0, 0.1])),
    ],
    ids=[
        "no rows",
        "too few rows",
        "collinear",
        "constant predictor",
        "constant target",
    ],
)
def test_degenerate_regression_returns_null_for_undefined_statistics(
    spark, rows, estimates
):
    fit = rows_of(
        fit_least_squares(
            make_df(spark, "a double, b double, y double", rows), "y", ["a", "b"]
        )
    )
    assert [estimate for _, estimate, _, _ in fit] == estimates
    assert {row[2:] for row in fit} == {(len(rows), None)}


def _log_loss(refused: pd.Series, p_refused: pd.Series | float) -> float:
    return -np.log(np.where(refused, p_refused, 1 - p_refused)).mean()


def test_refusal_model_beats_base_rate_without_label_leakage(spark, sample_dir):
    labelled = (
        run_named_sql("suggested_code_accounts", sample_dir)
        .to_pandas()
        .dropna(subset="code_action")
    )
    labelled["refused"], latest_qtr = (
        labelled["code_action"] != "Accepted",
        labelled["qtr"].max(),
    )
    predictions = jobs.suggestion_refusal_model(spark, sample_dir).toArrow()
    holdout = predictions.to_pandas()
    assert len(holdout) == (labelled["qtr"] == latest_qtr).sum()
    assert holdout["p_refused"].between(0, 1, inclusive="neither").all()
    base_rate = labelled.loc[labelled["qtr"] < latest_qtr, "refused"].mean()
    assert _log_loss(holdout["refused"], holdout["p_refused"]) < 0.97 * _log_loss(
        holdout["refused"], base_rate
    )

    listing_df = Extracts.in_folder(spark, sample_dir)["suggestion_listing"]
    relabelled_action = when(
        col("qtr") == latest_qtr, concat(lit("Not "), "code_action")
    ).otherwise(col("code_action"))
    relabelled_extracts = Extracts.of(
        suggestion_listing=listing_df.withColumn(
            "code_action", relabelled_action
        ).repartition(5)
    )
    columns = ("hub", "line_no", "p_refused")
    assert rows_of(
        models.suggestion_refusal_model(relabelled_extracts), *columns
    ) == rows_of(predictions, *columns)


def test_refusal_model_scores_unseen_and_missing_codes_and_coders(spark):
    def make_listing(
        qtr: str, actions: dict[str, str], coder: str | None
    ) -> list[dict]:
        base_row = {"qtr": qtr, "visit_id": "1", "coder": coder}
        return [
            {**base_row, "dx_proc": dx_proc, "code_action": action}
            for dx_proc, action in actions.items()
        ]

    train_rows = (
        make_listing(
            "2018.1", {"Dx: GOOD-a": "Accepted", "Dx: BAD-b": "Rejected"}, "Doe (a)"
        )
        * 50
    )
    holdout_rows = make_listing(
        "2018.2",
        dict.fromkeys(["Dx: GOOD-a", "Dx: BAD-b", "Dx: NEW-c", "no colon"], "Accepted"),
        None,
    )
    predictions_df = models.suggestion_refusal_model(
        make_extracts(spark, suggestion_listing=train_rows + holdout_rows)
    )
    probabilities = dict(rows_of(predictions_df, "code", "p_refused"))
    assert 0 < probabilities["GOOD"] < 0.1 and 0.9 < probabilities["BAD"] < 1
    assert probabilities["NEW"] == probabilities[None] == 0.5


def test_refusal_model_predicts_one_half_without_training_data(spark):
    listing = [
        {"dx_proc": "Dx: A-a"},
        {"visit_id": "1", "code_action": "Rejected"},
        {"visit_id": "2"},
    ]
    predictions_df = models.suggestion_refusal_model(
        make_extracts(spark, suggestion_listing=listing)
    )
    assert rows_of(predictions_df) == [("2018.1", 1, 2, "0", "A", True, 0.5)]


def test_peer_groups_are_compact_and_ordered_by_precision(spark, filled_dir):
    clustered_df = jobs.coder_peer_groups(spark, filled_dir)
    coders = clustered_df.toArrow().to_pandas()
    assert len(coders) == len(
        run_named_sql("coder_scorecard", filled_dir)
        .to_pandas()
        .dropna(subset=list(CLUSTER_FEATURES))
    )
    points = coders[list(CLUSTER_FEATURES)].to_numpy()
    centroids = coders.groupby("peer_group")[list(CLUSTER_FEATURES)].mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids["precision_pct"].is_monotonic_increasing
    )

    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(points)), coders["peer_group"] - 1
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum() <= 0.7 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    reclustered_df = with_clusters(
        clustered_df.drop("peer_group").repartition(3),
        CLUSTER_FEATURES,
        4,
        1,
        "peer_group",
    )
    assert rows_of(reclustered_df) == rows_of(clustered_df)


@pytest.mark.parametrize(
    "groups",
    [{}, {5.0: 1}, {1.0: 1, 2.0: 2, 9.0: 3}, {1.0: 1, 1.01: 2, 1.02: 3, 90.0: 4}],
)
def test_up_to_four_distinct_points_form_separate_clusters(spark, groups):
    points_df = make_df(spark, "x double", [(x,) for x in groups] * 3)
    assert dict(with_clusters(points_df, ["x"], 4, 1, "group").collect()) == groups


def test_improvement_detects_causal_effect_but_not_confounded_effect(spark):
    """Ability is a confounder: it raises query rate and speed, while query rate itself only raises severity."""
    rng, rows = np.random.default_rng(1), []
    for coder, ability in enumerate(rng.normal(size=300)):
        for qtr_index, qtr in enumerate(["2017.4", "2018.1", "2018.2", "2018.3"]):
            query_rate = 0.3 + 0.05 * ability + 0.02 * qtr_index + rng.normal(0, 0.03)
            severity = (
                4 + ability + 0.3 * qtr_index**2 + 2 * query_rate + rng.normal(0, 0.05)
            )
            minutes = 30 - 5 * ability + rng.normal(0, 1)
            rows.append(
                (
                    "coder",
                    str(coder),
                    qtr,
                    100,
                    query_rate,
                    rng.uniform(0.5, 0.9),
                    severity,
                    minutes,
                )
            )
    metrics_ddl = "query_rate double, precision_rate double, mean_severity double, minutes_per_visit double"
    panel_df = make_df(
        spark,
        f"level string, level_value string, qtr string, n_accounts bigint, {metrics_ddl}",
        rows,
    )
    effects = {
        (row.lever, row.outcome): row for row in estimate_effects(panel_df).collect()
    }

    causal = effects["query_rate", "mean_severity"]
    confounded = effects["query_rate", "minutes_per_visit"]
    assert (causal.verdict, causal.n_units, causal.n_changes) == ("improves", 300, 900)
    assert 0.15 < causal.ci_low < 0.2 < causal.ci_high < 0.25 < causal.naive_effect
    assert confounded.verdict == "unclear" and confounded.naive_effect < -5


def test_improvement_estimates_every_lever_outcome_pair_for_coders_and_facilities(
    spark, filled_dir
):
    effects = jobs.improvement_effect(spark, filled_dir).collect()
    assert (
        len({(row.level, row.lever, row.outcome) for row in effects})
        == len(effects)
        == 8
    )
    assert all(row.ci_low < row.effect < row.ci_high for row in effects)


@pytest.mark.parametrize(
    "job",
    [jobs.suggestion_refusal_model, jobs.coder_peer_groups, jobs.improvement_effect],
)
def test_empty_extracts_produce_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_refusal_fit_raises_when_not_converged(spark):
    schema = "code string, coder_id string, n bigint, n_refused bigint"
    counts_df = make_df(spark, schema, [("a", "x", 50, 45), ("b", "y", 50, 5)])
    with pytest.raises(NotConvergedError, match="refusal fit"):
        fit_refusal_model(counts_df, max_passes=1)


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("tallyward.models.peer_groups.MAX_ITERATIONS", 1)
    points_df = make_df(spark, "x double", [(float(n * n),) for n in range(200)])
    with pytest.raises(NotConvergedError, match="k-means"):
        with_clusters(points_df, ["x"], 4, 1, "group")


def test_t_critical_values_match_reference_tables():
    critical_values = [t_critical_value_95(dof) for dof in (1, 2, 9, 1_000_000)]
    assert critical_values == pytest.approx(
        [12.706205, 4.302653, 2.262157, 1.959966], abs=1e-6
    )


def test_small_panel_verdict_is_consistent_with_confidence_interval(spark):
    rows = [("coder", str(n), "2018.1", 100, 0.1, 0.5, 4.0, 30.0) for n in range(4)]
    rows += [
        (
            "coder",
            str(n),
            "2018.2",
            100,
            0.1 * n,
            0.5,
            4 + n + 0.01 * (n % 2),
            30.0 + n % 3,
        )
        for n in range(4)
    ]
    metrics_ddl = "query_rate double, precision_rate double, mean_severity double, minutes_per_visit double"
    panel_df = make_df(
        spark,
        f"level string, level_value string, qtr string, n_accounts bigint, {metrics_ddl}",
        rows,
    )
    effects = estimate_effects(panel_df).where("lever = 'query_rate'").collect()
    assert {
        (row.outcome, row.n_units, row.ci_low > 0, row.verdict) for row in effects
    } == {
        ("mean_severity", 4, True, "improves"),
        ("minutes_per_visit", 4, False, "unclear"),
    }

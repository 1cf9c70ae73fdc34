"""Tests for boundary cases in drift, model comparison, validation and display rules, and for sketch error bounds."""

import math
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from doorpulse.functions.numeric import round_half_up
from doorpulse.functions.times import WeeklySchedule
from doorpulse.operators import alerts, checks, comparison, dashboard, drift
from doorpulse.queries import drift as drift_queries
from doorpulse.queries import results as result_queries
from doorpulse.queries import waveforms as waveform_queries
from doorpulse.queries.drift_sql import UNPIVOTED_HISTORY
from doorpulse.queries.waveforms_sql import DOOR_POINTS
from doorpulse.schemas import BASELINE, FEATURES, MODEL_STORE, SCORE_DISTRIBUTIONS
from tests import made_up
from tests.comparing import index_by_key, collect_rows, run_sql

NAN = float("nan")


def test_drift_status_uses_strict_thresholds_before_rounding(spark):
    cases = [
        (2.0, 1.0),
        (2.00001, 1.0),
        (-3.0, 1.0),
        (3.00001, 1.0),
        (9.0, 0.0),
        (9.0, NAN),
        (None, 1.0),
        (None, 0.0),
    ]
    features = made_up.features(
        spark, [{name: mean for name, (mean, _) in zip(FEATURES, cases)}]
    )
    baseline_rows = [
        {"feature": name, "mean": 0.0, "std": std}
        for name, (_, std) in zip(FEATURES, cases)
    ]
    report = index_by_key(
        drift.build_drift_report(
            features,
            made_up.table(spark, [*baseline_rows, {"feature": "retired"}], BASELINE),
        ),
        "feature",
    )

    assert len(report) == len(cases)
    assert [report[name]["drift_sigma"] for name in FEATURES[:8]] == [
        2.0,
        2.0,
        3.0,
        3.0,
        0.0,
        None,
        None,
        0.0,
    ]
    assert [report[name]["status"] for name in FEATURES[:8]] == [
        "normal",
        "warning",
        "warning",
        "abnormal",
        *["normal"] * 4,
    ]


def test_lookback_window_includes_start_and_excludes_rows_extracted_after_as_of_date(
    spark,
):
    as_of = datetime(2026, 3, 9, 2)
    one_microsecond = timedelta(microseconds=1)
    start = as_of - timedelta(days=10)
    timestamps = [
        start - one_microsecond,
        start,
        as_of - one_microsecond,
        as_of,
        as_of - one_microsecond,
    ]
    run_dates = [date(2026, 3, 9)] * 4 + [date(2026, 3, 10)]
    rows = [
        {"recorded_at": t, "run_date": d, "energy": 10.0**i}
        for i, (t, d) in enumerate(zip(timestamps, run_dates))
    ]
    baseline = made_up.table(
        spark, [{"feature": "energy", "mean": 0.0, "std": 1.0}], BASELINE
    )

    schedule = WeeklySchedule(as_of, as_of + timedelta(days=14))
    actual = collect_rows(
        drift.compute_lookback_drift(
            made_up.features(spark, rows), baseline, schedule, 10
        ).orderBy("as_of")
    )
    assert [row["current_mean"] * row["n_samples"] for row in actual] == [110, 11100]


def test_wear_trends_extrapolate_linear_drift_and_ignore_noise(spark):
    start = datetime(2026, 1, 1)
    rows = [
        {
            **row,
            "recorded_at": start + timedelta(days=day),
            "energy": 100.0 - day,
            "max_diff": (-1.0) ** day,
        }
        for day, row in enumerate(made_up.make_feature_rows(21))
    ]
    rows[3]["energy"] = NAN
    baseline_rows = [
        {"feature": name, "mean": 100.0, "std": 10.0}
        for name in ("energy", "max_diff", "duration")
    ]

    (trend,) = collect_rows(
        drift.detect_wear_trends(
            made_up.features(spark, rows), made_up.table(spark, baseline_rows, BASELINE)
        )
    )
    assert (trend["feature"], trend["n_present"]) == ("energy", 20)
    assert [
        trend["sigma_per_day"],
        trend["current_sigma"],
        trend["days_to_abnormal"],
    ] == pytest.approx([-0.1, -2, 10])


def test_days_to_abnormal_is_zero_for_abnormal_door_regardless_of_slope(spark):
    rows = [
        {
            **row,
            "door": f"{intercept} {slope}",
            "recorded_at": datetime(2026, 1, 1 + day),
            "energy": intercept + slope * day,
        }
        for intercept in (-81.0, 81.0)
        for slope in (-1, 1)
        for day, row in enumerate(made_up.make_feature_rows(12))
    ]
    baseline = made_up.table(
        spark, [{"feature": "energy", "mean": 0.0, "std": 10.0}], BASELINE
    )
    assert [
        row["days_to_abnormal"]
        for row in collect_rows(
            drift.detect_wear_trends(made_up.features(spark, rows), baseline)
        )
    ] == [0] * 4


@pytest.mark.parametrize("decimals", [2, 3, 4])
def test_round_half_up_uses_shortest_decimal_representation(spark, decimals):
    rng = np.random.default_rng(0)
    midpoints = (
        rng.integers(-(10**9), 10**9, 2000) // 10 ** rng.integers(9, size=2000) + 0.5
    ) / 10**decimals
    values = np.concatenate(
        [
            midpoints,
            np.nextafter(midpoints, 0),
            rng.normal(size=2000) * 10.0 ** rng.integers(-8, 15, 2000),
        ]
    )
    df = made_up.table(spark, [{"x": x} for x in values.tolist()], "x double")

    for row in collect_rows(df.withColumn("short", round_half_up("x", decimals))):
        assert row["short"] == float(
            Decimal(repr(row["x"])).quantize(Decimal(10) ** -decimals, ROUND_HALF_UP)
        )


def test_first_model_is_recommended_on_score_std_tie(spark):
    model_stds = [
        ("unified", "a", 0.09245),
        ("individual", "b", 0.09245),
        ("individual", "a", NAN),
        ("individual", "c", None),
    ]
    rows = [
        {
            "model_level": level,
            "model_id": model_id,
            "algorithm": "lof",
            "score_std": std,
        }
        for level, model_id, std in model_stds
    ]
    distributions = made_up.table(spark, rows, SCORE_DISTRIBUTIONS)

    report = collect_rows(
        comparison.build_comparison_report(distributions).orderBy("row_no")
    )
    assert [row["recommended"] for row in report] == [False, True, False, False]
    facts = collect_rows(
        comparison.build_retrain_facts(
            comparison.build_comparison_summary(distributions)
        )
    )
    assert [fact["value"] for fact in facts] == [
        "3",
        "1",
        "推奨: 個別モデル / lof （score_std=0.0925 が最小で最も安定）",
    ]
    (no_data_summary,) = collect_rows(
        comparison.build_comparison_summary(
            made_up.table(spark, rows[2:], SCORE_DISTRIBUTIONS)
        )
    )
    assert (no_data_summary["model_id"], no_data_summary["recommendation"]) == (
        None,
        "データ不足のため推奨不可",
    )


def test_checks_pass_at_exactly_10_percent_missing_and_50_percent_danger(spark):
    rows = made_up.make_feature_rows(10)
    rows[0] |= dict.fromkeys([*FEATURES, "label"])
    rows[1]["operation"] = "close"

    def collect_statuses(check_results):
        return {row["check_name"]: row["status"] for row in collect_rows(check_results)}

    assert set(
        collect_statuses(
            checks.check_features(spark, made_up.features(spark, rows))
        ).values()
    ) == {"PASS"}
    rows[1] |= {"energy": NAN, "operation": "CLOSE"}
    statuses = collect_statuses(
        checks.check_features(spark, made_up.features(spark, rows).drop("car"))
    )
    assert [
        statuses[name] for name in ("has_columns", "missing_share", "both_operations")
    ] == ["ERROR", "WARN", "WARN"]

    predictions = [{"score": 1.0, "label": "danger"}, {"score": 0.0, "label": "normal"}]
    assert set(
        collect_statuses(
            checks.check_results(made_up.results(spark, predictions))
        ).values()
    ) == {"PASS"}
    danger_rollup = index_by_key(
        checks.rollup(checks.check_results(made_up.results(spark, predictions[:1]))),
        "section",
    )["all"]
    assert (danger_rollup["warnings"], danger_rollup["ok"]) == (1, True)
    assert collect_statuses(
        checks.check_models(made_up.table(spark, [], MODEL_STORE))
    ) == {
        "any_model": "ERROR",
        "has_individual": "WARN",
        "has_unified": "WARN",
    }


def test_display_scores_are_rounded_from_decimal_representation(spark):
    expected_by_score = {
        0.285: (0.285, 29),
        0.0005: (0.001, 0),
        -0.125: (-0.125, -13),
        1.4: (1.4, 100),
        NAN: (0, 0),
        None: (0, 0),
    }
    paginated = dashboard.paginate_results(
        made_up.results(spark, [{"score": score} for score in expected_by_score])
    ).orderBy("position")
    assert [
        (row["shown_score"], row["bar_percent"]) for row in collect_rows(paginated)
    ] == list(expected_by_score.values())


@pytest.mark.parametrize(
    ("page", "positions"),
    [(1, range(1, 21)), (55, range(1081, 1101)), (56, [1101]), (57, [])],
)
def test_pagination_returns_requested_page(spark, page, positions):
    results = made_up.results(spark, [{"car": car} for car in ["1", "01"] * 1101])
    page_rows = collect_rows(
        dashboard.get_result_page(
            results, dashboard.ResultFilter(car="1"), page
        ).orderBy("position")
    )
    assert [(row["position"], row["result_no"], row["pages"]) for row in page_rows] == [
        (p, 2 * p - 1, 56) for p in positions
    ]


def test_notification_facts_list_counts_then_first_danger_results(spark):
    rows = [
        {"label": "Danger"},
        *(
            {"label": "danger", "door": str(door), "score": door / 8}
            for door in (1, 7, 2, 8)
        ),
    ]
    facts = collect_rows(
        alerts.build_notification_facts(
            alerts.build_notification_headlines(made_up.results(spark, rows))
        ).orderBy("fact_no")
    )
    assert [fact["value"] for fact in facts] == [
        "5",
        "1",
        "0",
        "4",
        "スコア: 0.125",
        "スコア: 0.875",
        "スコア: 0.250",
    ]
    assert facts[5]["title"] == "1号車7番ドア"


APPROX_QUANTILE_CASES = [
    (
        drift_queries.approx_baseline_profile,
        f"SELECT feature, list(value ORDER BY value) AS sorted FROM {UNPIVOTED_HISTORY} WHERE value NOT NULL GROUP BY ALL",
        {"p25": 0.25, "p50": 0.5, "p75": 0.75},
        {"n_present": len, "min_value": min, "max_value": max},
        0.001,
    ),
    (
        result_queries.approx_score_thresholds,
        """SELECT car, door, operation, entry.name AS model_name, list(entry.score ORDER BY entry.score) AS sorted
        FROM (SELECT *, unnest(model_details) AS entry FROM result_history)
        WHERE entry.name NOT NULL AND isfinite(entry.score) GROUP BY ALL""",
        {"threshold_warning": 0.95, "threshold_danger": 0.99},
        {"n_scores": len, "max_score": max},
        0.001,
    ),
    (
        waveform_queries.approx_door_envelope,
        f"""SELECT door_id, operation, floor(20 * t + 0.5)::INT AS slot, list(combined ORDER BY combined) AS sorted
        FROM ({DOOR_POINTS}) WHERE combined NOT NULL AND t >= 0 AND t < 11 GROUP BY ALL""",
        {"p05_current": 0.05, "p50_current": 0.5, "p95_current": 0.95},
        {"n_samples": len, "mean_current": lambda values: sum(values) / len(values)},
        0.005,
    ),
]


@pytest.mark.parametrize(
    "case", APPROX_QUANTILE_CASES, ids=lambda case: case[0].__name__
)
def test_approx_quantiles_are_within_rank_error(spark, tables, case):
    query, sql, quantiles, exact_aggregates, rank_error = case
    groups = run_sql(tables, sql)
    key_columns = [name for name in groups[0] if name != "sorted"]
    actual = index_by_key(query(spark, tables), *key_columns)

    assert actual.keys() == index_by_key(groups, *key_columns).keys()
    for group_key, group in index_by_key(groups, *key_columns).items():
        values, n = group["sorted"], len(group["sorted"])
        assert all(
            math.isclose(actual[group_key][column], aggregate(values))
            for column, aggregate in exact_aggregates.items()
        )
        for column, q in quantiles.items():
            min_rank = max(math.floor((q - rank_error) * n), 1)
            max_rank = min(math.ceil((q + rank_error) * n) + 1, n)
            assert (
                values[min_rank - 1]
                <= actual[group_key][column]
                <= values[max_rank - 1]
            )

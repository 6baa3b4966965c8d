"""Validate approximate aggregations against exact results, and models against brute force or a holdout year."""

import bisect
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from goalmart.analytics import event_history
from goalmart.analytics import queries as analytics
from goalmart.literacy import (
    MUNICIPAL_RESULTS,
    MUNICIPAL_TARGETS,
    RATE,
    STATE_RESULTS,
    STATE_TARGETS,
)
from goalmart.models import clusters, forecast, outlook, panel, queries
from goalmart.operators.frames import create_small_df
from goalmart.sources.dataset import Dataset
from goalmart.sources.dataset_sql import with_shared_ctes
from tests.comparing import assert_rows, connect, collect_sorted_rows
from tests.samples import make_clean_df, result, target


def _fetch(data_dir: str, query: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(with_shared_ctes(query)).fetchall()


def _make_registry_df(spark, rows):
    schema = "id_municipio string, renda_per_capita double, pct_rural double, gasto_por_aluno double"
    return create_small_df(spark, rows, schema).withColumn("populacao", F.lit(1000))


def test_approx_quartiles_have_rank_error_within_one_percent(spark, medium_tables):
    expected = _fetch(
        medium_tables,
        """SELECT sigla_uf, date_trunc('month', event_time)::DATE, list_sort(list(taxa_alfabetizacao_atualizada))
        FROM timed_events LEFT JOIN municipality_profile USING (id_municipio)
        WHERE event_type = 'nova_medicao_desempenho' AND taxa_alfabetizacao_atualizada BETWEEN 0 AND 100
        GROUP BY ALL""",
    )
    actual = {
        row[:2]: row
        for row in analytics.approx_rate_quartiles(spark, medium_tables).collect()
    }
    assert len(actual) == len(expected)
    for state, month, rates in expected:
        row = actual[state, month]
        assert row.n == len(rates)
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[3:], strict=True):
            assert bisect.bisect_right(rates, estimate) >= (quantile - 0.01) * row.n - 1
            assert bisect.bisect_left(rates, estimate) <= (quantile + 0.01) * row.n + 1


def test_approx_distinct_municipality_counts_are_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected = _fetch(
        data_dir,
        """SELECT span, count(*), count(DISTINCT id_municipio) FROM (
            SELECT id_municipio,
                unnest([strftime(event_time, '%Y-%m-%d'), strftime(event_time, '%Y-%m'), 'all']) AS span
            FROM timed_events WHERE id_municipio IS NOT NULL
        ) GROUP BY span""",
    )
    actual = {
        row.span: row
        for row in analytics.approx_reporting_municipalities(spark, data_dir).collect()
    }
    assert len(actual) == len(expected)
    for span, row_count, municipality_count in expected:
        assert actual[span].event_rows == row_count
        assert actual[span].municipios == pytest.approx(
            municipality_count, rel=0.05, abs=2
        )


def test_finds_frequent_municipalities_in_skewed_data(spark):
    municipality_expr = """CASE
        WHEN id < 100 THEN 'early' WHEN id % 200 = 150 THEN '' WHEN id % 3 = 0 THEN 'flood' ELSE string(id)
    END"""
    events_df = spark.range(20_000, numPartitions=4).selectExpr(
        f"{municipality_expr} AS id_municipio"
    )
    counts = Counter(row[0] for row in events_df.collect())
    frequent_df = event_history.find_frequent_municipalities(
        events_df.union(spark.sql("SELECT NULL"))
    )
    assert_rows(
        frequent_df, [(name, counts[name], 20_000) for name in ("early", "", "flood")]
    )


@pytest.fixture(scope="module")
def data(spark, medium_tables):
    return Dataset(spark, medium_tables)


@pytest.fixture(scope="module")
def predicted(data):
    return forecast.forecast_rates(data.clean(MUNICIPAL_RESULTS), data.register())


def test_forecast_outperforms_naive_baseline(data, predicted):
    observed_rates = _fetch(
        data.folder,
        """SELECT id_municipio, max(rate) FILTER (ano = 2024) AS last, max(rate) FILTER (ano = 2025)
        FROM yearly_rates GROUP BY id_municipio HAVING last IS NOT NULL""",
    )
    assert_rows(
        predicted.rows.where("predicted BETWEEN 0 AND 100").drop("predicted"),
        observed_rates,
    )
    baseline, predictions, actual = np.array(
        [row[1:] for row in predicted.rows.dropna().collect()]
    ).T
    rmses = [
        float(np.sqrt(np.mean((estimate - actual) ** 2)))
        for estimate in (predictions, baseline)
    ]
    assert rmses[0] < 0.9 * rmses[1]
    assert_rows(forecast.forecast_errors(predicted), [(2025, len(actual), *rmses)])


def test_holdout_year_does_not_leak_into_forecast(data, predicted):
    results_df = data.clean(MUNICIPAL_RESULTS)
    altered_df = results_df.withColumns(
        {
            RATE: F.expr(f"if(ano < 2025, {RATE}, 1D)"),
            "id_municipio": F.expr("if(ano < 2025, id_municipio, 'x')"),
        }
    )
    refitted = forecast.forecast_rates(altered_df, data.register())
    assert collect_sorted_rows(refitted.rows.drop("actual")) == collect_sorted_rows(
        predicted.rows.drop("actual")
    )


def test_miss_risk_discriminates_between_missed_and_met_targets(data, predicted):
    risks_df = forecast.predict_miss_risks(predicted, data.clean(MUNICIPAL_TARGETS))
    risks_by_outcome = defaultdict(list)
    for row in risks_df.collect():
        assert 0 <= row.risk <= 1
        risks_by_outcome[row.missed].append(row.risk)
    pairwise_signs = np.sign(
        np.subtract.outer(risks_by_outcome[True], risks_by_outcome[False])
    )
    auc = (pairwise_signs.mean() + 1) / 2
    assert auc > 0.7
    assert forecast.risk_auc(risks_df).first().separation == pytest.approx(auc)


def test_forecast_without_history_uses_last_rate_and_logs_fallback(spark, caplog):
    rows = [result("1", 2024, 55), result("2", 2023, 1), result("3", 2024, 101)]
    results_df = make_clean_df(spark, MUNICIPAL_RESULTS, rows)
    fallback = forecast.forecast_rates(results_df, _make_registry_df(spark, []))
    assert_rows(fallback.rows, [("1", 55.0, 55.0, None)])
    assert fallback.typical_error is None and "no model was fitted" in caplog.text


@pytest.mark.parametrize("examples", [1, 49])
def test_two_consecutive_years_are_enough_to_fit_a_model(spark, examples):
    rows = [
        result(index, year, 20 + index + 4 * (year - 2023))
        for index in range(examples)
        for year in (2023, 2024)
    ]
    fitted = forecast.forecast_rates(
        make_clean_df(spark, MUNICIPAL_RESULTS, rows), _make_registry_df(spark, [])
    )
    assert fitted.typical_error < 0.1
    assert np.mean(
        [row.predicted - row.last_rate for row in fitted.rows.collect()]
    ) == pytest.approx(4, abs=0.01)


def test_clusters_are_converged_ordered_and_tighter_than_rate_quintiles(data):
    clustered_df = clusters.cluster_municipalities(
        data.clean(MUNICIPAL_RESULTS), data.register()
    )
    matrix = np.array([row[1:] for row in clustered_df.orderBy("rate").collect()])
    features = matrix[:, :-1]
    labels = matrix[:, -1].astype(int) - 1
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    quintile_inertia = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum()
        for quintile in np.array_split(points, 5)
    )
    assert squared_distances[np.arange(len(points)), labels].sum() <= quintile_inertia
    profiles = [
        (n + 1, int((labels == n).sum()), *features[labels == n].mean(axis=0).tolist())
        for n in range(5)
    ]
    assert_rows(clusters.cluster_profiles(clustered_df), profiles)


@pytest.mark.parametrize(
    ("rates", "groups"),
    [([], 0), ([50.1] * 7, 1), ([1, 1, 2, 3], 3), ([0] * 40 + [1, 2, 3, 4, 99], 5)],
)
def test_cluster_count_is_min_of_five_and_distinct_points(spark, rates, groups):
    results_df = make_clean_df(
        spark,
        MUNICIPAL_RESULTS,
        [result(index, 2024, rate) for index, rate in enumerate(rates)],
    )
    registry_df = _make_registry_df(
        spark, [(str(index), 0.1, 0.1, 0.1) for index in range(len(rates))]
    )
    assignments = clusters.cluster_municipalities(results_df, registry_df).collect()
    assert len(assignments) == len(rates)
    assert {row.cluster_no for row in assignments} == set(range(1, groups + 1))


def test_panel_imputation_matches_least_squares_fit(spark, awkward_tables):
    observed = _fetch(
        awkward_tables,
        """SELECT id_municipio, ano, rate FROM yearly_rates WHERE ano BETWEEN 2019 AND 2030
        AND id_municipio IN (SELECT id_municipio FROM yearly_rates WHERE ano = 2024)""",
    )
    rates = {(entity, year): rate for entity, year, rate in observed}
    entities = {entity for entity, _ in rates}
    years = {year for _, year in rates}

    def one_hot_encode(key):
        return [float(effect in key) for effect in (*entities, *years)]

    effects = np.linalg.lstsq(
        np.array([one_hot_encode(key) for key in rates]), list(rates.values())
    )[0]
    fitted = {
        (entity, year): float(effects @ one_hot_encode((entity, year)))
        for entity in entities
        for year in years
    }
    expected = [
        (*key, rates.get(key), estimate, rates.get(key, estimate))
        for key, estimate in fitted.items()
    ]
    assert_rows(queries.rate_panel_fill(spark, awkward_tables), expected)
    assert_rows(
        panel.impute_panel(
            make_clean_df(spark, MUNICIPAL_RESULTS, [result("1", 2023, 5)])
        ),
        [],
    )


def test_goal_probability_increases_with_projected_rate(spark):
    series = {
        "UP": (60, 66, 69, 75),
        "EDGE": (72, 71, 72, 75),
        "FLAT": (50, 52, 49, 51),
        "NEW": (70,),
    }
    results = [
        result(state, 2021 + step, rate)
        for state, rates in series.items()
        for step, rate in enumerate(rates)
    ]
    targets = [
        target("FLAT", 2023, 1),
        target("FLAT", 2024, 1, meta_alfabetizacao_2030=40),
        target("NONE", 2024, 1),
    ]
    probabilities_df = outlook.estimate_goal_probabilities(
        make_clean_df(spark, STATE_RESULTS, results),
        make_clean_df(spark, STATE_TARGETS, targets),
    )
    actual = {row.sigla_uf: row for row in probabilities_df.collect()}
    assert actual["UP"].probability > 0.99 and actual["FLAT"].probability < 0.01
    assert (actual["EDGE"].projected_2030, actual["EDGE"].probability) == pytest.approx(
        (80, 0.5)
    )
    assert actual["FLAT"].target_2030 == 40 and actual["FLAT"].target_probability > 0.9
    assert actual["NEW"].probability is None and actual["NONE"].years == 0

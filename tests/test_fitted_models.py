"""Test models with a unique solution against brute-force references on edge-case data."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from math import prod

import numpy as np
import pytest

from tests.support import assert_rows, collect_rows, sql_rows
from touchline.learning.markov import markov_removal_effects
from touchline.learning.odds import channel_conversion_odds
from touchline.learning.phase_weights import fit_phase_weights
from touchline.operators.bounded import create_local_dataframe
from touchline.queries import behaviour, learning, models

SCORES_DDL = "initializer double, holder double, closer double, credit double"


def test_removal_effects_match_brute_force(spark, odd, odd_folder, splitting):
    paths = sql_rows(
        odd_folder,
        """SELECT list(channel_name ORDER BY ts, session_id), ending IS NOT NULL
           FROM (SELECT *, (SELECT min(conv_ts) FROM purchases
                            WHERE user_id = visits.user_id AND conv_ts > ts) AS ending
                 FROM visits WHERE ts IS NOT NULL)
           GROUP BY user_id, ending""",
    )
    transitions = defaultdict(Counter)
    for channels, converted in paths:
        for origin, target in pairwise([None, *channels, converted]):
            transitions[origin][target] += 1

    def conversion_prob(removed_channels):
        state_probs = defaultdict(float, {True: 1.0})
        for _ in range(500):
            for origin, targets in transitions.items():
                if origin not in removed_channels:
                    weighted_sum = sum(
                        state_probs[target] * count for target, count in targets.items()
                    )
                    state_probs[origin] = weighted_sum / targets.total()
        return state_probs[None]

    effects = {
        name: 1 - conversion_prob({name}) / conversion_prob(set())
        for name in transitions
        if name is not None
    }
    scale = sum(converted for _, converted in paths) / sum(effects.values())
    expected = [(name, effect, effect * scale) for name, effect in effects.items()]
    assert_rows(models.markov_removal_effects(spark, odd_folder), expected)
    assert_rows(markov_removal_effects(odd.sessions, odd.conversions, hubs=3), expected)


def test_reweighting_matches_brute_force(spark, odd_folder, splitting):
    journeys = sql_rows(
        odd_folder,
        "SELECT revenue, list(channel_name) FROM journeys GROUP BY conv_id, revenue",
    )
    traffic_sql = (
        "SELECT channel_name, count(*) FROM visits WHERE ts IS NOT NULL GROUP BY ALL"
    )
    traffic = dict(sql_rows(odd_folder, traffic_sql))
    weights = dict.fromkeys(traffic, 1.0)
    for _ in range(10):
        credit, credit_revenue = defaultdict(float), defaultdict(float)
        for revenue, channels in journeys:
            total_weight = sum(weights[name] for name in channels)
            for name in channels:
                credit[name] += weights[name] / total_weight
                credit_revenue[name] += weights[name] / total_weight * revenue
        weights = {name: credit[name] / traffic[name] for name in traffic}
    expected = [
        (name, n, credit[name], credit_revenue[name], weights[name])
        for name, n in traffic.items()
    ]
    assert_rows(models.reweighted_channel_credit(spark, odd_folder), expected)


def test_frequent_itemsets_match_brute_force(spark, odd_folder):
    baskets = sql_rows(
        odd_folder, "SELECT list(DISTINCT channel_name) FROM journeys GROUP BY conv_id"
    )
    counts = Counter(
        subset
        for (basket,) in baskets
        for size in range(len(basket))
        for subset in combinations(sorted(basket), size + 1)
    )
    support = {subset: count / len(baskets) for subset, count in counts.items()}
    expected = [
        (
            list(subset),
            count,
            support[subset],
            support[subset] / prod(support[c,] for c in subset),
        )
        for subset, count in counts.items()
        if count >= 5
    ]
    assert_rows(behaviour.frequent_channel_sets(spark, odd_folder), expected)


@pytest.mark.parametrize("source", ["odd", "sample"])
def test_odds_ratios_match_newtons_method(spark, odd_folder, sample_root, source):
    folder = odd_folder if source == "odd" else f"{sample_root}/sf0.1"
    users = sql_rows(
        folder,
        """SELECT list(DISTINCT channel_name), ordered IS NOT NULL
           FROM visits LEFT JOIN (SELECT user_id, min(conv_ts) AS ordered
                                  FROM purchases GROUP BY ALL) USING (user_id)
           WHERE ts < coalesce(ordered, 'infinity') GROUP BY user_id, ordered""",
    )
    names = sorted({name for channels, _ in users for name in channels})
    features = np.array(
        [[1.0, *(name in channels for name in names)] for channels, _ in users]
    )
    labels = np.array([label for _, label in users], dtype=float)
    penalty, coefs = np.diag([0.0] + [1.0] * len(names)), np.zeros(len(names) + 1)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ coefs))
        hessian = (features.T * probs * (1 - probs)) @ features + penalty
        coefs -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + penalty @ coefs
        )
    expected = [
        (name, int(exposure.sum()), int(exposure @ labels), float(np.exp(coef)))
        for name, exposure, coef in zip(names, features.T[1:], coefs[1:], strict=True)
    ]
    assert_rows(
        learning.channel_conversion_odds(spark, folder), expected, tolerance=1e-7
    )


def test_odds_are_empty_without_conversions(shop):
    assert (
        channel_conversion_odds(shop.sessions, shop.conversions.limit(0)).count() == 0
    )


@pytest.mark.parametrize(
    "truth", [(0.2, 0.3, 0.5), (0.9, -0.4, 0.5), (3.0, -1.0, -1.0)]
)
def test_phase_weights_fit_at_least_as_well_as_grid_search(spark, truth):
    shares = np.random.default_rng(1).random((60, 3))
    credit = shares @ truth
    rows = [*np.column_stack([shares, credit]).tolist(), [1.0, None, 0.0, 9.0]]
    fitted = collect_rows(
        fit_phase_weights(create_local_dataframe(spark, rows, SCORES_DDL))
    )
    weights = np.array([row[1] for row in fitted])

    def rmse(candidate):
        return np.sqrt(np.mean((shares @ candidate - credit) ** 2))

    grid = [np.array([a, b, 50 - a - b]) / 50 for a in range(51) for b in range(51 - a)]
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert rmse(weights) <= min(map(rmse, grid)) + 1e-9
    assert fitted[0][2:] == (60, pytest.approx(rmse(weights), abs=1e-7))


def test_phase_weights_query_fits_all_rows_without_nulls(spark, odd_folder):
    scores_sql = "SELECT initializer, holder, closer, credit FROM answer_scores"
    examples = np.array(
        [row for row in sql_rows(odd_folder, scores_sql) if None not in row]
    )
    fitted = collect_rows(learning.fit_phase_weights(spark, odd_folder))
    residuals = examples @ [*(row[1] for row in fitted), -1]
    assert [row[0] for row in fitted] == ["initializer", "holder", "closer"]
    assert fitted[0][2:] == (
        len(examples),
        pytest.approx(np.sqrt(np.mean(residuals**2))),
    )


def test_phase_weights_handle_collinear_phases(spark):
    fitted = fit_phase_weights(
        create_local_dataframe(spark, [(1.0, 1.0, 1.0, 0.5)], SCORES_DDL)
    ).collect()
    assert sum(row.weight for row in fitted) == pytest.approx(1)
    assert fitted[0].rmse == pytest.approx(0.5)

"""Test models against brute force where an exact solution exists, otherwise on held-out data."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from hashlib import md5

import numpy as np
import pytest

from deckmill.learning import jobs, labels, outcomes, recommendations
from deckmill.learning.jobs import HOLDOUT_FROM
from deckmill.learning.ratings import fit_bradley_terry
from deckmill.plans.facts import Facts
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    decklists,
    build_membership_matrix,
    run_reference_sql,
    write_tables,
)


def is_early(row):
    return row["tournament_date"] is not None and row["tournament_date"] < HOLDOUT_FROM


def is_late(row):
    return row["tournament_date"] is not None and row["tournament_date"] >= HOLDOUT_FROM


def get_late_tournament_urls(data_dir):
    return {
        row["tournament_url"]
        for row in run_reference_sql("dim_tournaments", data_dir)
        if is_late(row)
    }


def test_archetype_strengths_solve_likelihood_equations(spark, any_dir):
    contests = defaultdict(list)
    for side in run_reference_sql("described_sides", any_dir):
        set_name, archetype, opponent = (
            side["set_name"],
            side["archetype"],
            side["opponent_archetype"],
        )
        if (
            None not in (set_name, archetype, opponent)
            and archetype != opponent
            and side["result"] in ("WIN", "LOSS")
        ):
            contests[set_name, archetype].append((opponent, side["result"] == "WIN"))
            contests[set_name, opponent].append((archetype, side["result"] == "LOSS"))
    rows_by_key = {
        row[:2]: row for row in jobs.archetype_strength(spark, any_dir).collect()
    }
    assert rows_by_key.keys() == contests.keys()
    for key, row in rows_by_key.items():
        assert row[2:4] == (len(contests[key]), sum(won for _, won in contests[key]))
        opponent_strengths = [
            rows_by_key[row.set_name, opponent].strength
            for opponent, _ in contests[key]
        ] + [1, 1]
        expected_wins = sum(
            row.strength / (row.strength + strength) for strength in opponent_strengths
        )
        assert expected_wins == pytest.approx(row.contests_won + 1, rel=1e-10)


def test_strengths_converge_on_highly_imbalanced_results():
    win_matrix = np.diag([10**12] * 4, k=1)
    strengths = fit_bradley_terry(win_matrix)
    assert strengths[2] == pytest.approx(1, rel=1e-3)
    assert strengths[0] / strengths[1] == pytest.approx(1e12, rel=1e-6)


def test_player_ratings_match_reference_after_twenty_iterations(spark, any_dir):
    games = {
        (
            side["tournament"],
            side["round"],
            *(pair if side["result"] == "WIN" else pair[::-1]),
        )
        for side in run_reference_sql("current_sides", any_dir)
        if side["result"] in ("WIN", "LOSS") and side["p2"] not in ("", side["p1"])
        for pair in [(side["p1"], side["p2"])]
    }
    opponents, wins = defaultdict(list), Counter()
    for *_, winner, loser in games:
        opponents[winner].append(loser)
        opponents[loser].append(winner)
        wins[winner] += 1
    ratings = dict.fromkeys(opponents, 1.0)
    for _ in range(20):
        ratings = {
            name: (wins[name] + 1)
            / (
                2 / (rating + 1)
                + sum(1 / (rating + ratings[opponent]) for opponent in opponents[name])
            )
            for name, rating in ratings.items()
        }
    expected = [
        (name, len(opponents[name]), wins[name], ratings[name]) for name in ratings
    ]
    assert_rows_equal(jobs.player_ratings(spark, any_dir), expected, tolerance=1e-10)


def test_card_effects_match_reference_ridge_regression(spark, any_dir):
    cards_by_deck = {deck["deck_id"]: deck["cards"] for deck in decklists(any_dir)}
    sides_by_archetype = defaultdict(list)
    for side in run_reference_sql("described_sides", any_dir):
        if side["archetype"] is not None:
            sides_by_archetype[side["archetype"]].append(
                (cards_by_deck[side["deck_id"]], side["result"] == "WIN")
            )
    expected = []
    for archetype, sides in sides_by_archetype.items():
        card_counts = Counter(name for names, _ in sides for name in names)
        feature_cards = [
            name
            for name in card_counts
            if len(sides) <= 20 * card_counts[name] <= 19 * len(sides)
        ]
        design_matrix = [
            [1] + [name in names for name in feature_cards] for names, _ in sides
        ]
        penalty = math.sqrt(10) * np.eye(len(feature_cards) + 1)[1:]
        targets = [float(won) for _, won in sides] + [0] * len(feature_cards)
        weights = np.linalg.lstsq(np.vstack([design_matrix, penalty]), targets)[0][1:]
        expected += [
            (archetype, n, card_counts[n], 100 * float(w))
            for n, w in zip(feature_cards, weights)
        ]
    assert_rows_equal(jobs.learn_card_effects(spark, any_dir), expected, tolerance=1e-8)


def test_approximate_nearest_neighbours_are_close_to_exact(spark, any_dir):
    decks = {deck["participant_id"]: deck for deck in decklists(any_dir)}
    id_counts = Counter(deck["participant_id"] for deck in decklists(any_dir))

    def jaccard_similarity(left, right):
        return len(set(left) & set(right)) / len(set(left) | set(right))

    approx_scores = {}
    for row in jobs.approx_nearest_classified_deck(spark, any_dir).collect():
        if id_counts[row.participant_id] == id_counts[row.neighbour_id] == 1:
            deck, neighbour = decks[row.participant_id], decks[row.neighbour_id]
            assert row.participant_id not in approx_scores and deck["archetype"] is None
            assert row.archetype == neighbour["archetype"] is not None
            assert (
                row.similarity
                == jaccard_similarity(deck["cards"], neighbour["cards"])
                >= 0.5
            )
        approx_scores[row.participant_id] = row.similarity
    vectors = build_membership_matrix([deck["cards"] for deck in decks.values()])
    is_classified = np.array(
        [deck["archetype"] is not None for deck in decks.values()], bool
    )
    overlaps = vectors[~is_classified] @ vectors[is_classified].T
    sizes = vectors.sum(axis=1, dtype=float)
    similarities = overlaps / (
        sizes[~is_classified, None] + sizes[is_classified] - overlaps
    )
    best_scores = dict(
        zip(np.array(list(decks))[~is_classified], similarities.max(axis=1, initial=0))
    )
    matchable_ids = [key for key in best_scores if best_scores[key] >= 0.6]
    assert sum(
        approx_scores.get(key, 0) >= best_scores[key] - 0.1 for key in matchable_ids
    ) >= 0.9 * len(matchable_ids)


def test_clusters_are_compact_with_exact_centroid_distances(spark, any_dir, store):
    decks = {
        (deck["tournament"], deck["player"]): tuple(deck["cards"])
        for deck in decklists(any_dir)
        if deck["archetype"] is None
    }
    rows = jobs.cluster_unclassified_decks(spark, any_dir, store.root).collect()
    assert sorted(row[:2] for row in rows) == sorted(decks)
    assert len({(decks[row[:2]], row.cluster_no) for row in rows}) == len(
        set(decks.values())
    )
    vectors = build_membership_matrix([decks[row[:2]] for row in rows]).astype(float)
    cluster_ids = np.array([row.cluster_no for row in rows])
    for row, vector in zip(rows, vectors):
        centroid = vectors[cluster_ids == row.cluster_no].mean(axis=0)
        assert row.cluster_no in range(8)
        assert row.squared_distance == pytest.approx(
            ((vector - centroid) ** 2).sum(), abs=1e-9
        )
    if len(rows) >= 100:
        total_sum_of_squares = ((vectors - vectors.mean(axis=0)) ** 2).sum()
        assert sum(row.squared_distance for row in rows) <= 0.8 * total_sum_of_squares
    cluster_sizes_df = (
        store.read(jobs.RULE_CANDIDATES).select("cluster_no", "decks").distinct()
    )
    assert_rows_equal(cluster_sizes_df, Counter(row.cluster_no for row in rows).items())


@pytest.mark.parametrize("lists", [1, 3])
def test_each_distinct_decklist_gets_own_cluster_when_fewer_than_k(
    spark, tmp_path, lists
):
    data_dir = write_tables(
        tmp_path,
        participant_deck=[
            (n, 1, dt.datetime(2026, 1, 1), "cup", f"p{n}", None) for n in range(9)
        ],
        participant_deck_cards=[
            (n, n, 0, f"c{n % lists}", None, 1, "energy") for n in range(9)
        ],
        archetype_rules=[],
    )
    clusters_df = jobs.cluster_unclassified_decks(spark, data_dir).drop(
        "tournament_url", "player_name"
    )
    assert_rows_equal(clusters_df, [(n % lists, 0.0) for n in range(9)])


def test_labels_are_predicted_for_all_decks_outside_training_set(spark, any_dir, store):
    site_labels = {
        (row["tournament_link"], row["name"]): row["deck"] or None
        for row in run_reference_sql("current_standings", any_dir)
    }
    decks = {(deck["tournament"], deck["player"]): deck for deck in decklists(any_dir)}
    training_labels = {
        key: site_labels[key]
        for key in decks
        if is_early(decks[key]) and site_labels.get(key)
    }
    predictions_df = jobs.learn_deck_labels(spark, any_dir, store.root)
    expected = [
        (*key, site_labels.get(key)) for key in decks if key not in training_labels
    ]
    assert_rows_equal(predictions_df.drop("predicted_label"), expected)
    rows = predictions_df.collect()
    assert {row.predicted_label for row in rows} <= set(training_labels.values())
    if len(training_labels) >= 1000:
        accuracy = np.mean(
            [row.site_label == row.predicted_label for row in rows if row.site_label]
        )
        assert store.read(jobs.LABEL_ACCURACY).first().accuracy == pytest.approx(
            accuracy
        )
        assert accuracy >= 0.8
        saved_model_df = store.read(labels.MODEL_PATH)
        rescored_df = labels.predict(
            saved_model_df, Facts.open(spark, any_dir).decklists()
        )
        rescored_rows = rescored_df.select(
            "tournament_url", "player_name", "predicted_label"
        ).collect()
        assert {(*row[:2], row.predicted_label) for row in rows} <= set(rescored_rows)


def test_classifier_learns_all_high_cardinality_labels(spark):
    decks_df = spark.range(3000).selectExpr(
        "id AS deck_id",
        "array('Staple', concat('Card ', id % 1500)) AS cards",
        "concat('Label ', id % 1500) AS site_label",
    )
    unseen_deck_df = spark.sql("SELECT -1L, array('Never seen'), 'Label 0'")
    predictions_df = labels.predict(
        labels.train(decks_df), decks_df.filter("id < 1500").union(unseen_deck_df)
    )
    assert_rows_equal(labels.accuracy(predictions_df), [(1501, 1.0)])


def test_rule_mining_handles_oversized_training_deck(spark):
    oversized_deck = sorted(["Fox", "Gem", *(f"Only here {n}" for n in range(50_000))])
    decks_df = spark.createDataFrame(
        enumerate([oversized_deck, ["Fox", "Gem"], ["Fox", "Owl"]]),
        "deck_id bigint, cards array<string>",
    )
    assert_rows_equal(
        recommendations.mine_association_rules(decks_df),
        [("Fox", "Gem", 2 / 8), ("Gem", "Fox", 2 / 7)],
    )


def test_match_outcome_model_beats_random_baseline(spark, any_dir, store):
    sides = [
        side
        for side in run_reference_sql("described_sides", any_dir)
        if side["result"] in ("WIN", "LOSS")
        and None not in (side["archetype"], side["opponent_archetype"])
    ]
    predictions_df = jobs.learn_match_outcome(spark, any_dir, store.root)
    expected = [
        (side["tournament"], side["player"], side["round"], side["result"] == "WIN")
        for side in filter(is_late, sides)
    ]
    assert_rows_equal(predictions_df.drop("win_probability"), expected)
    predictions = [(row.win_probability, row.won) for row in predictions_df.collect()]
    assert all(0 < prob < 1 for prob, _ in predictions)
    if sum(map(is_early, sides)) >= 5000:
        log_loss = -np.mean(
            [math.log(prob if won else 1 - prob) for prob, won in predictions]
        )
        assert store.read(jobs.OUTCOME_LOG_LOSS).first().log_loss == pytest.approx(
            log_loss
        )
        assert log_loss < 0.685


def test_swapping_players_gives_complementary_probability(spark, odd_dir, store):
    jobs.learn_match_outcome(spark, odd_dir, store.root)
    games_df = spark.createDataFrame(
        [
            ("ann", "stranger", "Vorlith", "Brazzock"),
            ("stranger", "ann", "Brazzock", "Vorlith"),
        ],
        "player_name string, opponent_name string, archetype string, opponent_archetype string",
    )
    original, swapped = outcomes.predict(
        store.read(jobs.OUTCOME_MODEL), games_df
    ).collect()
    assert original.win_probability != 0.5
    assert original.win_probability + swapped.win_probability == pytest.approx(1)


def test_holdout_results_and_labels_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path
):
    holdout_urls = get_late_tournament_urls(odd_dir)
    tables = generate_edge_case_tables()
    replacements = {"WIN": "LOSS", "LOSS": "WIN", "X": "Z", "Y": "X"}
    for name in ("participant_matches", "tournament_participants"):
        tables[name] = [
            (
                (*row[:7], replacements.get(row[7], row[7]), *row[8:])
                if row[3] in holdout_urls
                else row
            )
            for row in tables[name]
        ]
    modified_dir = write_tables(tmp_path, **tables)
    for job, label_col in (
        (jobs.learn_match_outcome, "won"),
        (jobs.learn_deck_labels, "site_label"),
    ):
        baseline_rows = job(spark, odd_dir).drop(label_col).collect()
        assert_rows_equal(
            job(spark, modified_dir).drop(label_col), baseline_rows, tolerance=1e-6
        )


def test_recommendations_beat_popularity_baseline(spark, any_dir, store):
    training_decks = [deck["cards"] for deck in decklists(any_dir) if is_early(deck)]
    card_counts = Counter(name for cards in training_decks for name in cards)
    cards_by_popularity = sorted(
        card_counts, key=lambda name: (-card_counts[name], name)
    )
    recommendations_by_deck = defaultdict(list)
    for row in sorted(jobs.recommend_deck_cards(spark, any_dir, store.root).collect()):
        recommendations_by_deck[row[:2]].append(row)
    hits, baseline_hits = [], []
    for deck in decklists(any_dir):
        if is_late(deck) and len(deck["cards"]) > 1:
            cards_by_hash = {
                md5((deck["player"] + n).encode()).hexdigest(): n for n in deck["cards"]
            }
            hidden_card = cards_by_hash[min(cards_by_hash)]
            candidates = [
                name
                for name in cards_by_popularity
                if name == hidden_card or name not in deck["cards"]
            ]
            rows = recommendations_by_deck.pop((deck["tournament"], deck["player"]))
            recommended_cards = {row.card_name for row in rows}
            assert [row.pick_rank for row in rows] == list(
                range(1, len(candidates[:5]) + 1)
            )
            assert {row.hidden_card for row in rows} == {hidden_card}
            assert len(recommended_cards) == len(rows) and recommended_cards <= set(
                candidates
            )
            hits.append(hidden_card in recommended_cards)
            baseline_hits.append(hidden_card in candidates[:5])
    assert not recommendations_by_deck
    if len(training_decks) >= 1000:
        expected_report = (
            len(hits),
            sum(hits) / len(hits),
            sum(baseline_hits) / len(hits),
        )
        assert_rows_equal(store.read(jobs.RECOMMENDATION_HIT_RATES), [expected_report])
        assert sum(hits) >= 1.3 * sum(baseline_hits)


def compute_monthly_shares(data_dir):
    rows = run_reference_sql("monthly_shares", data_dir)
    shares = {
        (row["tournament_month"], row["archetype"]): 100 * row["decks"] / row["field"]
        for row in rows
    }
    holdout_keys = [
        (row["tournament_month"], row["archetype"])
        for row in rows
        if row["since"] and row["since"] < row["tournament_month"] >= HOLDOUT_FROM
    ]
    return shares, holdout_keys


def test_forecasts_cover_known_archetypes_and_sum_to_at_most_100(spark, any_dir):
    shares, holdout_keys = compute_monthly_shares(any_dir)
    forecasts_df = jobs.forecast_meta_share(spark, any_dir)
    assert_rows_equal(
        forecasts_df.drop("forecast_share"),
        [(*key, shares[key]) for key in holdout_keys],
    )
    monthly_totals = Counter()
    for row in forecasts_df.collect():
        assert row.forecast_share >= 0
        monthly_totals[row.tournament_month] += row.forecast_share
    assert all(total <= 100 + 1e-9 for total in monthly_totals.values())


def test_forecasts_beat_naive_previous_month_baseline(spark, sample_dir, store):
    shares, _ = compute_monthly_shares(sample_dir)
    months = sorted({month for month, _ in shares})
    previous_month = dict(zip(months[1:], months))
    rows = jobs.forecast_meta_share(spark, sample_dir, store.root).collect()
    baseline_error = sum(
        abs(row.actual_share - shares[previous_month[row[0]], row[1]]) for row in rows
    )
    assert (
        sum(abs(row.actual_share - row.forecast_share) for row in rows)
        <= baseline_error
    )
    (next_month,) = {
        row.tournament_month for row in store.read(jobs.NEXT_MONTH_FORECAST).collect()
    }
    assert 28 <= (next_month - months[-1]).days <= 31


def test_month_does_not_leak_into_its_own_forecast(spark, odd_dir, tmp_path):
    holdout_urls = get_late_tournament_urls(odd_dir)
    tables = generate_edge_case_tables()
    holdout_deck_ids = {
        deck[0] for deck in tables["participant_deck"] if deck[3] in holdout_urls
    }
    card_lines = [
        line
        for line in tables["participant_deck_cards"]
        if line[1] not in holdout_deck_ids
    ]
    modified_dir = write_tables(
        tmp_path, **tables | {"participant_deck_cards": card_lines}
    )
    first_holdout_month = min(month for month, _ in compute_monthly_shares(odd_dir)[1])
    baseline_df, modified_df = (
        jobs.forecast_meta_share(spark, data_dir).filter(
            f"tournament_month = '{first_holdout_month}'"
        )
        for data_dir in (odd_dir, modified_dir)
    )
    assert_rows_equal(
        baseline_df.drop("actual_share"), modified_df.drop("actual_share").collect()
    )

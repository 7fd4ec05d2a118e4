"""The ten built-in metric models, each with its source table, dimensions and measures.

All means are unweighted averages of the published rows, so a variant with five games has the same
weight as one with five thousand. To weight by games, use
`analysis.results.compute_weighted_win_rates`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from deckmill.functions.rates import mean_of_rounded


@dataclass(frozen=True)
class Measure:
    """An aggregation over one column of a model's source table."""

    aggregate: Callable[[str], Column]
    column: str
    description: str


@dataclass(frozen=True)
class MetricModel:
    """A warehouse table with its available dimensions and measures.

    `derived` maps derived column names to SQL expressions. These columns can be used in
    dimensions, measures and filters.
    """

    table: str
    description: str
    dimensions: tuple[str, ...]
    measures: Mapping[str, Measure]
    derived: Mapping[str, str] = field(default_factory=dict)


_GAME_MEASURES = {
    "total_matches": Measure(
        F.sum, "total_matches", "Sides played, whatever their result."
    ),
    "total_wins": Measure(F.sum, "wins", "Sides won."),
}
_RECORD_MEASURES = {
    **_GAME_MEASURES,
    "total_losses": Measure(F.sum, "losses", "Sides lost."),
    "total_ties": Measure(F.sum, "ties", "Sides tied."),
}


def _build_sum_measures(**descriptions: str) -> dict[str, Measure]:
    return {
        column: Measure(F.sum, column, description)
        for column, description in descriptions.items()
    }


def _build_mean_measures(
    prefix: str = "avg_", **descriptions: str
) -> dict[str, Measure]:
    return {
        prefix + column: Measure(mean_of_rounded, column, description)
        for column, description in descriptions.items()
    }


METRIC_MODELS = {
    "archetype_stats": MetricModel(
        "mart_archetype_stats",
        "How each archetype variant did in each card-set period.",
        ("set_name", "archetype", "sub_archetype"),
        _RECORD_MEASURES
        | _build_mean_measures(win_rate="Mean percentage of sides won."),
    ),
    "monthly_meta_shifts": MetricModel(
        "mart_monthly_meta_shifts",
        "How much each archetype was played, and how well, month by month.",
        ("tournament_month", "archetype"),
        _build_sum_measures(
            archetype_participants="Decks of the archetype.",
            total_participants="All decks of the month, once for each archetype's row.",
        )
        | _GAME_MEASURES
        | _build_mean_measures(
            meta_share="Mean percentage of the month's decks.",
            win_rate="Mean percentage of sides won.",
        ),
    ),
    "archetype_matchups": MetricModel(
        "mart_archetype_matchups",
        "Who beats whom: the results of each variant against each other one.",
        (
            "set_name",
            "p1_archetype",
            "p1_sub_archetype",
            "p2_archetype",
            "p2_sub_archetype",
        ),
        _RECORD_MEASURES
        | _build_mean_measures(
            prefix="",
            win_ties_rate="Mean percentage of sides won or tied.",
            win_no_ties_rate="Mean percentage of sides won.",
        ),
    ),
    "cards_used": MetricModel(
        "mart_cards_used",
        "How much each card is played, over all decks.",
        ("set_name", "card_name", "card_code", "card_kind"),
        _build_sum_measures(
            total_used="Copies played.",
            decks_containing="Decks that hold the card, once for each printing they hold.",
        ),
    ),
    "card_staples": MetricModel(
        "mart_archetype_card_staples",
        "Which cards the decks of an archetype are built from.",
        ("archetype", "card_name", "card_code", "card_kind"),
        _build_sum_measures(
            decks_with_card="The archetype's decks that hold the card.",
            total_archetype_decks="All the archetype's decks, once for each card's row.",
        )
        | _build_mean_measures(
            inclusion_rate="Mean percentage of the archetype's decks that hold the card.",
            mean_quantity="Mean copies in a deck that holds it.",
        ),
    ),
    "matchup_suggestions": MetricModel(
        "mart_matchup_suggestions",
        "Uncommon cards that go with winning a difficult matchup.",
        ("set_name", "archetype", "opponent_archetype", "suggested_card", "card_kind"),
        _build_sum_measures(sample_size="Sides played with the card.")
        | _build_mean_measures(
            win_rate_with_card="Mean percentage won by decks that hold the card.",
            win_rate_without_card="Mean percentage won by decks that lack it.",
            relevance_score="Mean gap between the two, in points.",
            suggested_quantity="Mean copies in the decks that won.",
        ),
    ),
    "tournament_analysis": MetricModel(
        "mart_tournament_analysis",
        "Which tournaments are known, how large they were and how much of them is recorded.",
        (
            "tournament_id",
            "tournament_name",
            "tournament_date",
            "format",
            "winner_name",
            "set_name",
        ),
        _build_sum_measures(
            player_count="Players as listed.", total_matches="Sides recorded."
        ),
    ),
    "deck_analysis": MetricModel(
        "mart_deck_analysis",
        "How each player did in each tournament.",
        ("set_name", "player_name", "tournament_url"),
        _RECORD_MEASURES
        | {
            "avg_win_rate": Measure(
                F.avg, "win_rate", "Mean fraction won, from 0 to 1."
            )
        },
    ),
    "cards": MetricModel(
        "dim_cards",
        "The catalogue of cards found in decks.",
        ("card_id", "card_name", "card_code", "card_kind"),
        {},
    ),
    "matches": MetricModel(
        "fct_matches",
        "Single sides of games, for looking behind any of the totals.",
        (
            "match_id",
            "participant_id",
            "opponent_id",
            "tournament_id",
            "result",
            "opponent_name",
            "round",
        ),
        {"match_count": Measure(F.count, "*", "Sides.")},
    ),
}

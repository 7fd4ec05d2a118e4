"""Entry points for the analysis reports.

Each job takes the input table directory and an optional store directory. If a store is given, its
merged raw tables are read instead of the corresponding input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckmill.analysis import decklists, reach, results, rule_audit, trends
from deckmill.plans.facts import Facts
from deckmill.sources.lookups import read_rule_file
from deckmill.sources.store import TableStore

PLAYER_SKETCHES = "summaries/archetype_players"


def analysis_archetype_matches(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    suffix: str = "vorlith",
) -> DataFrame:
    """Find the match sides where either player's archetype ends with the given suffix."""
    return results.filter_matches_by_archetype_suffix(
        Facts.open(spark, data_dir, store_dir), suffix
    )


def analysis_holder_decklists(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    suffix: str = "vorlith",
    card: str = "Pimblet",
) -> DataFrame:
    """List all cards in decks that match an archetype suffix and contain the given card."""
    return decklists.get_decklists_with_card(
        Facts.open(spark, data_dir, store_dir), suffix, card
    )


def analysis_last_tournament_results(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List each archetype's games in the latest tournament where it was played."""
    return results.get_last_tournament_results(Facts.open(spark, data_dir, store_dir))


def weighted_rates_rollup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute game-weighted and unweighted mean win rates, with subtotals and a grand total."""
    return results.compute_weighted_win_rates(Facts.open(spark, data_dir, store_dir))


def expected_field_win_rate(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each archetype's expected win rate per period, weighted by opponent meta share."""
    return results.compute_expected_win_rates(Facts.open(spark, data_dir, store_dir))


def matchup_confidence(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute confidence intervals for matchup win rates and flag significant advantages."""
    return results.compute_matchup_intervals(Facts.open(spark, data_dir, store_dir))


def top_cut_conversion(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, places: int = 8
) -> DataFrame:
    """Compare each archetype's top-cut finishes with the number expected by chance."""
    return results.top_cut_conversion(Facts.open(spark, data_dir, store_dir), places)


def approx_win_rate_quantiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute quantiles of deck win rates per archetype and period."""
    return results.compute_win_rate_quantiles(Facts.open(spark, data_dir, store_dir))


def meta_share_momentum(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the month-over-month change in each archetype's meta share."""
    return trends.compute_share_momentum(Facts.open(spark, data_dir, store_dir))


def rule_coverage_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report which archetype rules are used, shadowed or dead."""
    return rule_audit.compute_rule_coverage(Facts.open(spark, data_dir, store_dir))


def reclassify_with_new_rules(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report how decks would be reclassified under the next version of the archetype rules."""
    facts = Facts.open(spark, data_dir, store_dir)
    return rule_audit.count_reclassified_decks(
        facts, read_rule_file(facts.tables["lookup_lines"]).rows
    )


def previous_deck_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report what each player changed since their previous deck."""
    return decklists.compute_deck_changes(Facts.open(spark, data_dir, store_dir))


def identical_decklists(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate the results of decks with identical decklists."""
    return decklists.aggregate_identical_decklists(
        Facts.open(spark, data_dir, store_dir)
    )


def consensus_decklists(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    deck_size: int = 60,
) -> DataFrame:
    """Build a consensus decklist per archetype and period as a starting point for deck building."""
    return decklists.build_consensus_decklists(
        Facts.open(spark, data_dir, store_dir), deck_size
    )


def card_pair_affinity(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find card pairs that co-occur within an archetype more or less often than by chance."""
    return decklists.compute_pair_affinity(Facts.open(spark, data_dir, store_dir))


def frequent_card_packages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find sets of two or more cards that are frequently played together."""
    return decklists.find_frequent_card_sets(Facts.open(spark, data_dir, store_dir))


def deck_families(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Cluster decklists that are connected by single-card changes."""
    return decklists.find_deck_families(Facts.open(spark, data_dir, store_dir))


def approx_distinct_players(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish player sketches per archetype and period, and roll up approximate distinct counts."""
    sketches = reach.build_archetype_sketches(Facts.open(spark, data_dir, store_dir))
    return reach.estimate_distinct_players(
        TableStore(spark, store_dir).publish(PLAYER_SKETCHES, sketches)
    )


def approx_card_reach(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate distinct players per card and month over a trailing three-month window."""
    return reach.compute_card_reach(Facts.open(spark, data_dir, store_dir))

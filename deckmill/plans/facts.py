"""Shared joins of decks, cards and matches, used by the models, reports and ML jobs.

A deck is the current deck row of a player in a tournament; `deck_id` is that row's id. Callers
request the deck attributes they need, and only the tables required for those are read:

- `participant_id`: the published surrogate key of the player's tournament entry;
- `archetype`, `sub_archetype`: null if no rule matches the deck;
- `tournament_date`, `tournament_month`: null if the tournament is missing or has no date;
- `set_name`: also null if the tournament predates every card set.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmill.functions.ids import surrogate_key
from deckmill.functions.rates import OUTCOME_COLUMNS, outcome_counts, sum_columns
from deckmill.operators.joins import skew_join, as_of_join
from deckmill.operators.rules import select_best_rule, match_rules
from deckmill.operators.spread import apply_by_key
from deckmill.plans import staging
from deckmill.plans.staging import CARD_KEYS
from deckmill.session import once_per_name
from deckmill.sources.files import materialize
from deckmill.sources.schemas import DECKS, MATCHES, TOURNAMENTS
from deckmill.sources.tables import SourceTables

ENTRY_KEYS = ["tournament_url", "player_name"]
RULE_COLUMNS = ("archetype", "sub_archetype")
CALENDAR_COLUMNS = ("tournament_date", "tournament_month", "set_name")
_SIDE_COLUMNS = (*ENTRY_KEYS, "round", "opponent_name", "result")


def match_archetype_rules(card_lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per `deck_id` and archetype rule whose key cards are all in the deck."""
    key_cards = (
        "if(card_name_2 IS NULL, array(card_name_1), array(card_name_1, card_name_2))"
    )
    prepared_rules = rules.selectExpr(
        "meta_rank", *RULE_COLUMNS, f"{key_cards} AS required"
    )
    return match_rules(card_lines, prepared_rules, basket="deck_id", item="card_name")


def classify(card_lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Classify each `deck_id` by its best rule, preferring two key cards, then the earlier rule."""
    return select_best_rule(
        match_archetype_rules(card_lines, rules), "deck_id", "meta_rank", RULE_COLUMNS
    )


class Facts:
    """Query plans over the raw and lookup tables in `tables`.

    `shared` lists the datasets to materialize for reuse: decks, card_totals, sides, records,
    results or pairings. Each is computed on first use, with all attributes, and written to a
    scratch table by `keep`. `published` may supply readers for the sides and cards fact tables.
    """

    def __init__(
        self,
        tables: SourceTables,
        shared: Collection[str] = (),
        published: Mapping[str, Callable[[], DataFrame]] | None = None,
        keep: Callable[[DataFrame, str], DataFrame] = materialize,
    ):
        self.tables = tables
        self.shared = frozenset(shared)
        self.keep = keep
        self._published = published or {}
        self._stored = once_per_name(self._store)

    @staticmethod
    def open(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> Facts:
        """Open the facts from `data_dir`, or from raw tables merged into `store_dir` if given."""
        return Facts(SourceTables.open(spark, data_dir, store_dir))

    def _store(self, dataset_name: str) -> DataFrame:
        plans = {
            "decks": lambda: self._decks(*RULE_COLUMNS, *CALENDAR_COLUMNS),
            "card_totals": lambda: self._card_totals("archetype", "set_name"),
            "sides": lambda: self._current_sides.select(*MATCHES.fields),
            "records": self._records,
            "results": lambda: self._results(
                *RULE_COLUMNS, "tournament_month", "set_name"
            ),
            "pairings": self._all_pairings,
        }
        return self.keep(plans[dataset_name](), dataset_name)

    @cached_property
    def tournaments(self) -> DataFrame:
        return staging.stage_tournaments(self.tables.current(TOURNAMENTS))

    @cached_property
    def tournaments_with_sets(self) -> DataFrame:
        """Tournaments with `set_name` and `release_date` of the latest set as of their date."""
        calendar = self.tables["card_sets"].select("set_name", "release_date")
        return as_of_join(
            self.tournaments,
            calendar,
            "tournament_date",
            "release_date",
            tie_break="set_name",
        )

    @cached_property
    def participants(self) -> DataFrame:
        return staging.stage_participants(self.tables.current(DECKS))

    @cached_property
    def _archetypes(self) -> DataFrame:
        rules = self.tables["archetype_rules"]
        if self.tables.only is None:
            return classify(self.card_lines, rules)
        # Filtering by deck shuffles the card lines, so first drop those that no rule references.
        key_cards = rules.selectExpr("explode(array(card_name_1, card_name_2))")
        return classify(
            staging.stage_card_lines(self.tables.card_lines(key_cards)), rules
        )

    def decks(self, *attributes: str) -> DataFrame:
        """Return one row per deck: `deck_id`, `tournament_url`, `player_name` and `attributes`."""
        decks = (
            self._stored("decks")
            if "decks" in self.shared
            else self._decks(*attributes)
        )
        return decks.select("deck_id", *ENTRY_KEYS, *attributes)

    def _decks(self, *attributes: str) -> DataFrame:
        decks = self.participants.selectExpr("source_id AS deck_id", *ENTRY_KEYS)
        if calendar_columns := [
            name for name in attributes if name in CALENDAR_COLUMNS
        ]:
            tournaments = (
                self.tournaments_with_sets
                if "set_name" in calendar_columns
                else self.tournaments
            )
            tournaments = tournaments.selectExpr(
                "*", "trunc(tournament_date, 'month') AS tournament_month"
            )
            decks = skew_join(
                decks,
                tournaments.select("tournament_url", *calendar_columns),
                ["tournament_url"],
                "left",
            )
        if any(name in RULE_COLUMNS for name in attributes):
            decks = decks.join(self._archetypes, "deck_id", "left")
        # The surrogate key does not compress, so compute it after the shuffles.
        return decks.withColumn(
            "participant_id", surrogate_key("player_name", "tournament_url")
        )

    def lookup(self, *attributes: str) -> DataFrame:
        """Return the given attributes keyed by `deck_id`, for joining to card lines."""
        return self.decks(*attributes).drop(*ENTRY_KEYS)

    def classified_decks(self, *attributes: str) -> DataFrame:
        """Return the decks that match a rule, with `archetype` and the given attributes."""
        return self.decks("archetype", *attributes).filter("archetype IS NOT NULL")

    @cached_property
    def card_lines(self) -> DataFrame:
        return staging.stage_card_lines(self.tables.card_lines())

    def per_deck(
        self,
        transform: Callable[..., DataFrame],
        item: Sequence[str],
        lookup: DataFrame,
    ) -> DataFrame:
        """Apply `transform(lines, lookup)` in size-bounded partitions that contain whole decks.

        Both tables have `deck_id`; the card lines also have `quantity` and the `item` columns.
        """
        value_columns = [*item, "quantity"]
        lines = self.card_lines.select("deck_id", *value_columns)
        return apply_by_key(
            transform,
            ["deck_id"],
            lines,
            lookup,
            repetitive=value_columns,
            keep=self.keep,
        )

    def sum_lines(self, decks: DataFrame, item: Sequence[str]) -> DataFrame:
        """Sum `quantity` per row of `decks` and value of the `item` columns.

        The join and the aggregation share one shuffle by deck. Nearly every line is its own group,
        so the number of lines per task must be bounded.
        """

        def sum_quantities(lines: DataFrame, deck_lookup: DataFrame) -> DataFrame:
            # A join directly after a shuffle would reset the shuffle's partition count.
            lines = lines.withColumn("quantity", F.expr("bigint(quantity)"))
            grouped = lines.join(deck_lookup, "deck_id").groupBy(
                *deck_lookup.columns, *item
            )
            return grouped.agg(*sum_columns("quantity"))

        return self.per_deck(sum_quantities, item, decks)

    def cards(self, *attributes: str) -> DataFrame:
        """Return one row per deck and card, with its total `quantity` and the given attributes."""
        if "cards" in self._published:
            cards = self._published["cards"]()
            if set(attributes) <= set(cards.columns):
                return cards.select("deck_id", *attributes, *CARD_KEYS, "quantity")
        return self.sum_lines(self.lookup(*attributes), CARD_KEYS)

    def copies(self, *attributes: str) -> DataFrame:
        """Sum `quantity` per deck and card name, across all kinds and printings."""
        return self.sum_lines(self.lookup(*attributes), ["card_name"])

    def card_totals(self, *attributes: str) -> DataFrame:
        """Count `decks` and `copies` per card, optionally grouped by `archetype` or `set_name`."""
        if "card_totals" in self.shared:
            base_totals = self._stored("card_totals")
            return base_totals.groupBy(*attributes, *CARD_KEYS).agg(
                *sum_columns("decks", "copies")
            )
        return self._card_totals(*attributes)

    def _card_totals(self, *attributes: str) -> DataFrame:
        grouped = self.cards(*attributes).groupBy(*attributes, *CARD_KEYS)
        return grouped.agg(
            F.expr("count(*) AS decks"), F.expr("sum(quantity) AS copies")
        )

    @cached_property
    def name_sets(self) -> DataFrame:
        """Sorted distinct card names (`cards`) per `deck_id` with card lines, current or not.

        Names are deduplicated before the shuffle, so the card catalogue bounds the size of a set.
        """
        card_names = F.expr("sort_array(collect_set(card_name)) AS cards")
        return self.card_lines.groupBy("deck_id").agg(card_names)

    def decklists(self, *attributes: str) -> DataFrame:
        """Return the decks that have card lines, with `cards` and the given attributes."""
        return self.decks(*attributes).join(self.name_sets, "deck_id")

    @cached_property
    def _current_sides(self) -> DataFrame:
        return self.tables.current(MATCHES)

    @property
    def sides(self) -> DataFrame:
        """Match sides: one row per match and player, from that player's perspective."""
        if "sides" in self._published:
            return self._published["sides"]()
        current = (
            self._stored("sides") if "sides" in self.shared else self._current_sides
        )
        return staging.stage_matches(current)

    @property
    def records(self) -> DataFrame:
        """Match, win, loss and tie counts per player and tournament."""
        return self._stored("records") if "records" in self.shared else self._records()

    def _records(self) -> DataFrame:
        return self.sides.groupBy(*ENTRY_KEYS).agg(*outcome_counts())

    def with_records(self, decks: DataFrame, how: str = "inner") -> DataFrame:
        """Join each deck to its player's outcome counts; "left" keeps decks with no match sides."""
        return decks.join(self.records, ENTRY_KEYS, how)

    def results(self, *attributes: str) -> DataFrame:
        """Return each deck's entry keys and outcome counts, which are null without match sides.

        `attributes` may include the archetype columns, `tournament_month` and `set_name`.
        """
        results = (
            self._stored("results")
            if "results" in self.shared
            else self._results(*attributes)
        )
        return results.select(*ENTRY_KEYS, *attributes, *OUTCOME_COLUMNS)

    def _results(self, *attributes: str) -> DataFrame:
        return self.with_records(self.decks(*attributes), "left").drop("deck_id")

    def pairings(self, *attributes: str) -> DataFrame:
        """Return the match sides played with a classified deck; see `join_with_decks`."""
        return (
            self._stored("pairings")
            if "pairings" in self.shared
            else self._pairings(*attributes)
        )

    def _all_pairings(self) -> DataFrame:
        return apply_by_key(
            lambda sides, decks: join_with_decks(sides, decks, decks),
            ["tournament_url"],
            self.sides.select(*_SIDE_COLUMNS),
            self.classified_decks("sub_archetype", *CALENDAR_COLUMNS),
            when_dealt=_pair_within_tournaments,
        )

    def _pairings(self, *attributes: str) -> DataFrame:
        sides = self.sides.select(*_SIDE_COLUMNS)
        decks = self.classified_decks(*attributes)
        opponents = self.classified_decks(
            *[name for name in attributes if name in RULE_COLUMNS]
        )
        return join_with_decks(sides, decks, opponents)


def join_with_decks(
    sides: DataFrame, decks: DataFrame, opponents: DataFrame
) -> DataFrame:
    """Inner-join each match side to its player's deck in `decks`.

    The archetype columns of the opponent's deck are added with the prefix `opponent_`; they are
    null for a bye and where the opponent's deck is not in `opponents`.
    """
    aliases = [
        f"{name} AS opponent_{name}"
        for name in RULE_COLUMNS
        if name in opponents.columns
    ]
    opponent_decks = opponents.selectExpr(
        "tournament_url", "player_name AS opponent_name", *aliases
    )
    # The player's deck has more columns, so join it last to avoid reshuffling them.
    return sides.join(opponent_decks, ["tournament_url", "opponent_name"], "left").join(
        decks, ENTRY_KEYS
    )


def _pair_within_tournaments(sides: DataFrame, decks: DataFrame) -> DataFrame:
    """Compute `join_with_decks(sides, decks, decks)` for inputs partitioned by tournament.

    Either join would reshuffle the sides, whereas a window only sorts within partitions.
    """
    attributes = [column for column in decks.columns if column not in ENTRY_KEYS]
    entries = decks.dropna(subset=ENTRY_KEYS).selectExpr(
        *ENTRY_KEYS,
        "player_name AS opponent_name",
        f"struct({', '.join(attributes)}) AS deck",
    )

    def build_lookup_sql(player_column: str, value_expr: str) -> str:
        partition_keys = f"tournament_url, {player_column}"
        return f"first({value_expr}, true) OVER (PARTITION BY hash({partition_keys}), {partition_keys})"

    opponent_columns = {
        f"opponent_{name}": f"deck.{name}"
        for name in RULE_COLUMNS
        if name in attributes
    }
    return (
        sides.unionByName(entries, allowMissingColumns=True)
        .withColumns(
            {
                alias: F.expr(build_lookup_sql("opponent_name", field))
                for alias, field in opponent_columns.items()
            }
        )
        .withColumn("own", F.expr(build_lookup_sql("player_name", "deck")))
        .filter("deck IS NULL AND own IS NOT NULL")
        .select(*sides.columns, *opponent_columns, "own.*")
    )

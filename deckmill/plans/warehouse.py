"""The twenty warehouse models, their layers, and the job that publishes them."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmill.plans import marts, semantic, staging, suggestions
from deckmill.plans.descriptions import COLUMN_DESCRIPTIONS, MODEL_DESCRIPTIONS
from deckmill.plans.facts import Facts
from deckmill.session import once_per_name, run_concurrently
from deckmill.sources.files import materialize
from deckmill.sources.schemas import CARD_LINES, DECKS, MATCHES, TOURNAMENTS
from deckmill.sources.store import PARTITION, TableStore, Transaction
from deckmill.sources.tables import SourceTables, raw_name

STAGING = "staging"
SEMANTIC = "semantic"
CONSUMPTION = "consumption"
UNREADABLE_VALUES_TABLE = "reports/unreadable_tournament_values"


@dataclass(frozen=True)
class Model:
    """A view (in staging) or a table (in the other layers).

    `define` takes the facts followed by the upstream models in `reads`; `shares` lists the `Facts`
    datasets that it needs more than once. `order` is the sort order applied on read, with a
    leading '-' for descending. `view` is the table's corresponding staging view. `by_month` builds
    the rows for a table partitioned by tournament month, and `holds` names the `Facts` dataset
    that downstream models then read from that table.
    """

    name: str
    layer: str
    define: Callable[..., DataFrame]
    reads: tuple[str, ...] = ()
    shares: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    view: str | None = None
    by_month: Callable[[Facts], DataFrame] | None = None
    holds: str | None = None

    @property
    def table(self) -> str:
        return f"{self.layer}/{self.name}"


_MODEL_DEFINITIONS = (
    Model("stg_tournaments", STAGING, lambda facts: facts.tournaments),
    Model("stg_participants", STAGING, lambda facts: facts.participants),
    Model("stg_matches", STAGING, lambda facts: facts.sides),
    Model("stg_deck_cards", STAGING, semantic.staged_deck_cards),
    Model(
        "dim_tournaments",
        SEMANTIC,
        lambda facts: facts.tournaments,
        view="stg_tournaments",
    ),
    Model(
        "dim_participants",
        SEMANTIC,
        lambda facts: facts.participants,
        view="stg_participants",
    ),
    Model(
        "fct_matches",
        SEMANTIC,
        lambda facts: facts.sides,
        view="stg_matches",
        by_month=semantic.matches_by_month,
        holds="sides",
    ),
    Model(
        "fct_deck_composition",
        SEMANTIC,
        semantic.deck_composition,
        view="stg_deck_cards",
        by_month=semantic.composition_by_month,
        holds="cards",
    ),
    Model("dim_cards", SEMANTIC, semantic.card_catalogue),
    Model("dim_card_sets", SEMANTIC, semantic.card_set_calendar),
    Model("dim_deck_archetypes", SEMANTIC, semantic.deck_archetypes),
    Model("mart_archetype_stats", CONSUMPTION, marts.archetype_stats),
    Model(
        "mart_archetype_matchups",
        CONSUMPTION,
        marts.archetype_matchups,
        order=("set_name", "p1_archetype", "p2_archetype"),
    ),
    Model("mart_cards_used", CONSUMPTION, marts.cards_used, order=("-total_used",)),
    Model("mart_deck_analysis", CONSUMPTION, marts.deck_analysis, order=("-win_rate",)),
    Model("mart_tournament_analysis", CONSUMPTION, marts.tournament_analysis),
    Model(
        "mart_monthly_meta_shifts",
        CONSUMPTION,
        marts.monthly_meta_shifts,
        order=("-tournament_month", "-meta_share"),
        by_month=lambda facts: semantic.by_month(marts.monthly_meta_shifts(facts)),
    ),
    Model(
        "mart_archetype_card_staples",
        CONSUMPTION,
        marts.archetype_card_staples,
        order=("archetype", "-inclusion_rate", "card_name"),
    ),
    Model(
        "mart_player_lifetime_stats",
        CONSUMPTION,
        marts.player_lifetime_stats,
        order=("-wins",),
    ),
    Model(
        "mart_matchup_suggestions",
        CONSUMPTION,
        suggestions.matchup_suggestions,
        reads=("card_lift", "mart_archetype_card_staples", "mart_cards_used"),
        shares=("decks", "card_totals"),
        order=(*suggestions.MATCHUP_KEYS, "-relevance_score", "suggested_card"),
    ),
)
MODELS = {model.name: model for model in _MODEL_DEFINITIONS}

# This mart can be refreshed incrementally by month. The store tracks the input table versions it
# was built from in a separate layer.
MONTHLY_MART = MODELS["mart_monthly_meta_shifts"]
MONTHLY_INPUTS_KEY = "monthly_mart_inputs"
_MONTHLY_INPUTS = (
    TOURNAMENTS.name,
    DECKS.name,
    CARD_LINES,
    MATCHES.name,
    "archetype_rules",
)

# Intermediate results that a model reads but that are not published.
_INTERMEDIATE_STEPS = {"card_lift": suggestions.card_lift}


def find_model(name: str) -> Model:
    if name not in MODELS:
        raise ValueError(f"unknown model {name!r}; choose from {', '.join(MODELS)}")
    return MODELS[name]


def list_layer_models(layer: str) -> list[str]:
    return [model.name for model in _MODEL_DEFINITIONS if model.layer == layer]


def publish(
    txn: Transaction,
    model: Model,
    df: DataFrame,
    replacing: Collection[str] | None = None,
) -> DataFrame:
    """Write a model's table, or the month partitions in `replacing`, with column descriptions."""
    if model is MONTHLY_MART:
        for name in _MONTHLY_INPUTS:
            if raw_name(name) in txn:
                txn.alias(raw_name(name), f"{MONTHLY_INPUTS_KEY}/{name}")
    hidden_columns = semantic.DECK_COLUMNS if model.holds else ()
    return txn.write(
        model.table, df, replacing, hidden_columns, COLUMN_DESCRIPTIONS
    ).drop(PARTITION)


class Warehouse:
    """Builds models from source tables into a store, and serves them."""

    def __init__(self, tables: SourceTables, store: TableStore):
        self.tables = tables
        self.store = store

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ) -> Warehouse:
        """Open the warehouse in `store_dir`, preferring raw tables merged there to `data_dir`."""
        store = TableStore(spark, store_dir)
        return cls(SourceTables(spark, data_dir, store), store)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)[name]

    def read(self, *names: str) -> dict[str, DataFrame]:
        """Read models from one snapshot, computing any unbuilt models from the sources."""
        snapshot = Transaction(self.store)
        models = [find_model(name) for name in names]
        stored = {
            model.name: snapshot.read(model.table)
            for model in models
            if model.table in snapshot
        }
        missing = [model for model in models if model.name not in stored]
        return stored | self._compute(missing)

    def describe(self, name: str) -> dict:
        """Return a model's layer and description, and each column's type and description."""
        columns = {
            column: {"type": dtype, "description": COLUMN_DESCRIPTIONS[column]}
            for column, dtype in self[name].dtypes
        }
        layer = MODELS[name].layer
        return {
            "layer": layer,
            "description": MODEL_DESCRIPTIONS[name],
            "columns": columns,
        }

    def ordered(self, name: str) -> DataFrame:
        """Return a sorted model. Tables are stored unsorted, so only reads incur the sort cost."""
        order = [
            F.desc_nulls_last(key[1:]) if key.startswith("-") else F.asc_nulls_last(key)
            for key in find_model(name).order
        ]
        return self[name].orderBy(*order) if order else self[name]

    def build(self, *names: str) -> dict[str, DataFrame]:
        """Publish the named models (all by default) in one commit, and return them by name.

        Models are written concurrently, each as soon as its dependencies are written. The commit
        is atomic: readers see either the previous build or the complete new one.
        """
        models = [find_model(name) for name in names or MODELS]
        models += [MODELS[model.view] for model in models if model.view]
        with self.store.transaction() as txn:
            built = self._compute(models, txn)
        for name, df in built.items():
            if MODELS[name].layer == STAGING:
                df.createOrReplaceTempView(name)
            elif MODELS[name].holds:
                built[name] = df.drop(*semantic.DECK_COLUMNS)
        return built

    def _compute(
        self, models: Sequence[Model], txn: Transaction | None = None
    ) -> dict[str, DataFrame]:
        """Plan the models concurrently. With `txn`, write each table before dependents read it."""
        sources = self.tables if txn is None else replace(self.tables, store=txn)
        table_models = [model for model in models if model.layer != STAGING]
        models_to_write = [] if txn is None else table_models

        def compute_models(names: Sequence[str]) -> list[DataFrame]:
            return run_concurrently(
                sources.spark, *[partial(compute_model, name) for name in names]
            )

        @once_per_name
        def compute_model(name: str) -> DataFrame:
            if name in _INTERMEDIATE_STEPS:
                return _INTERMEDIATE_STEPS[name](facts)
            model = MODELS[name]
            if model not in models_to_write:
                model_facts = view_facts if model.layer == STAGING else facts
                return model.define(model_facts, *compute_models(model.reads))
            if name == "dim_tournaments":
                parse_failures = staging.unreadable_tournament_values(
                    sources.current(TOURNAMENTS)
                )
                txn.write(UNREADABLE_VALUES_TABLE, parse_failures)
            build_plan = model.by_month or model.define
            return publish(txn, model, build_plan(facts, *compute_models(model.reads)))

        shared = {
            dataset_name for model in table_models for dataset_name in model.shares
        }
        if len(table_models) > 1:
            shared |= {"decks", "sides", "results", "pairings"}
        published = {
            model.holds: partial(compute_model, model.name)
            for model in models_to_write
            if model.holds
        }
        facts = Facts(
            sources,
            shared,
            published,
            txn.materialize if models_to_write else materialize,
        )
        # Views outlive the build, so they must not read its scratch tables.
        view_facts = Facts(sources, published=published)
        names = [model.name for model in models]
        return dict(zip(names, compute_models(names)))


def row_counts(built_models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per built model with its layer and row count."""
    counts = [
        df.selectExpr(
            f"'{name}' AS model_name",
            f"'{MODELS[name].layer}' AS layer",
            "count(*) AS row_count",
        )
        for name, df in built_models.items()
    ]
    return reduce(DataFrame.union, counts)

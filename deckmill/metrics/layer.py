"""Compile requests for dimensions and measures into lazy DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmill.metrics.catalog import METRIC_MODELS, MetricModel
from deckmill.plans.descriptions import COLUMN_DESCRIPTIONS
from deckmill.plans.warehouse import Warehouse

Filter = Column | Callable[[DataFrame], Column] | Mapping[str, Any]
Models = Mapping[str, MetricModel]

_COMPARISON_OPERATORS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda column, values: column.isin(values),
    "not in": lambda column, values: ~column.isin(values),
    "like": lambda column, pattern: column.like(pattern),
    "not like": lambda column, pattern: ~column.like(pattern),
    "ilike": lambda column, pattern: column.ilike(pattern),
}
_NULL_PREDICATES = {"is null": F.isnull, "is not null": F.isnotnull}
_LOGICAL_OPERATORS = {"and": operator.and_, "or": operator.or_}
_SORT_DIRECTIONS = {"asc": F.asc_nulls_last, "desc": F.desc_nulls_last}


class RequestError(ValueError):
    """Raised when a metric request is malformed or references an unknown name."""


def _validate_names(
    names: Iterable[str], valid_names: Collection[str], label: str
) -> None:
    for name in names:
        if name not in valid_names:
            raise RequestError(
                f"unknown {label} {name!r}; choose from: {', '.join(valid_names)}"
            )


def _model(name: str, models: Models) -> MetricModel:
    _validate_names([name], models, "model")
    return models[name]


def list_models(models: Models = METRIC_MODELS) -> dict[str, str]:
    """Return a mapping of model names to descriptions."""
    return {name: model.description for name, model in models.items()}


def describe_model(name: str, models: Models = METRIC_MODELS) -> dict[str, Any]:
    """Return a model's table, dimensions and measures as a JSON-serializable dict."""
    model = _model(name, models)
    descriptions = COLUMN_DESCRIPTIONS | dict(model.derived)
    return {
        "name": name,
        "table": model.table,
        "description": model.description,
        "dimensions": {
            dimension: descriptions.get(dimension, "") for dimension in model.dimensions
        },
        "measures": {
            key: measure.description for key, measure in model.measures.items()
        },
    }


def _build_filter_condition(filter_spec: Filter, df: DataFrame) -> Column:
    if isinstance(filter_spec, Column):
        return filter_spec
    if callable(filter_spec):
        return filter_spec(df)
    if not isinstance(filter_spec, Mapping):
        raise RequestError(
            "a filter is a Column, a function of the table, or a mapping"
        )
    op = str(filter_spec.get("operator", "=")).lower()
    _validate_names(
        [op],
        [*_COMPARISON_OPERATORS, *_NULL_PREDICATES, *_LOGICAL_OPERATORS],
        "operator",
    )
    if op in _LOGICAL_OPERATORS:
        if not filter_spec.get("conditions"):
            raise RequestError(f"operator {op!r} needs 'conditions'")
        return reduce(
            _LOGICAL_OPERATORS[op],
            [
                _build_filter_condition(condition, df)
                for condition in filter_spec["conditions"]
            ],
        )
    _validate_names([filter_spec.get("field")], df.columns, "filter field")
    if op in _NULL_PREDICATES:
        return _NULL_PREDICATES[op](filter_spec["field"])
    value = filter_spec.get("value", filter_spec.get("values"))
    if value is None:
        raise RequestError(f"operator {op!r} needs a 'value'")
    return _COMPARISON_OPERATORS[op](F.col(filter_spec["field"]), value)


class MetricLayer:
    """Queries metric models against a warehouse or a mapping of table names to DataFrames."""

    def __init__(
        self,
        tables: Warehouse | Mapping[str, DataFrame],
        models: Models = METRIC_MODELS,
    ):
        self.tables = tables
        self.models = models

    def query(
        self,
        model: str,
        dimensions: Sequence[str] = (),
        measures: Sequence[str] = (),
        filters: Filter | Sequence[Filter] = (),
        order_by: Sequence[str | Sequence[str]] = (),
        limit: int | None = None,
    ) -> DataFrame:
        """Group the model's table by `dimensions` and aggregate the requested `measures`.

        `filters` are combined with AND and applied before aggregation. Each is a Column, a function
        of the DataFrame, `{"field", "operator", "value"}`, or `{"operator": "and" | "or",
        "conditions"}`. `order_by` lists requested columns or (name, "asc" | "desc") pairs. The
        dimensions act as tiebreakers, so `limit` is deterministic.
        """
        metric_model = _model(model, self.models)
        if any(isinstance(names, str) for names in (dimensions, measures, order_by)):
            raise RequestError(
                "dimensions, measures and order_by are lists, also of one name"
            )
        output_cols = [*dimensions, *measures]
        sort_order = dict(
            (key, "asc") if isinstance(key, str) else key for key in order_by
        )
        _validate_names(dimensions, metric_model.dimensions, "dimension")
        _validate_names(measures, metric_model.measures, "measure")
        _validate_names(sort_order, output_cols, "column to order by")
        _validate_names(sort_order.values(), _SORT_DIRECTIONS, "direction")
        if not output_cols or len(set(output_cols)) < len(output_cols):
            raise RequestError(
                "ask for at least one dimension or measure, and for each only once"
            )
        if limit is not None and (type(limit) is not int or limit < 0):
            raise RequestError(
                f"the limit must be a whole number from 0, not {limit!r}"
            )

        df = self.tables[metric_model.table]
        for name, sql in metric_model.derived.items():
            df = df.withColumn(name, F.expr(sql))
        for filter_spec in filters if isinstance(filters, Sequence) else [filters]:
            df = df.filter(_build_filter_condition(filter_spec, df))
        selected_measures = {name: metric_model.measures[name] for name in measures}
        agg_exprs = [
            measure.aggregate(measure.column).alias(name)
            for name, measure in selected_measures.items()
        ]
        if agg_exprs:
            result_df = df.groupBy(*dimensions).agg(*agg_exprs)
        else:
            result_df = df.select(*dimensions).distinct()
        if sort_order or (limit is not None and dimensions):
            sort_order |= {name: "asc" for name in dimensions if name not in sort_order}
            result_df = result_df.orderBy(
                *[
                    _SORT_DIRECTIONS[direction](name)
                    for name, direction in sort_order.items()
                ]
            )
        return result_df if limit is None else result_df.limit(limit)

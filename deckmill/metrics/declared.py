"""Load user-defined metric models from a JSON file alongside the built-in models.

    {"player_activity": {
        "table": "mart_player_lifetime_stats",
        "description": "How much people play.",
        "derived": {"is_regular": "total_matches >= 100"},
        "dimensions": ["favorite_archetype", "is_regular"],
        "measures": {"players": "count(*)", "win_share": "sum(wins) / sum(total_matches)"}}}

Only `table` is required. Derived columns and measures are Spark SQL, so treat the file as code.
"""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import functions as F

from deckmill.metrics.catalog import METRIC_MODELS, Measure, MetricModel

_MODEL_FIELD_TYPES = {
    "table": str,
    "description": str,
    "derived": dict,
    "dimensions": list,
    "measures": dict,
}


def load_models(path: str | Path | None) -> dict[str, MetricModel]:
    """Merge the built-in models with any in `path`, which override built-ins of the same name."""
    specs = json.loads(Path(path).read_text(encoding="utf-8")) if path else {}
    return METRIC_MODELS | {name: _model(name, spec) for name, spec in specs.items()}


def _model(name: str, spec: dict) -> MetricModel:
    has_valid_fields = all(
        isinstance(value, _MODEL_FIELD_TYPES.get(field, ()))
        for field, value in spec.items()
    )
    if "table" not in spec or not has_valid_fields:
        expected = ", ".join(
            f"{field} ({field_type.__name__})"
            for field, field_type in _MODEL_FIELD_TYPES.items()
        )
        raise ValueError(f"model {name!r} needs a table, and may have only: {expected}")
    return MetricModel(
        spec["table"],
        spec.get("description", ""),
        tuple(spec.get("dimensions", ())),
        {
            key: Measure(F.expr, sql, sql)
            for key, sql in spec.get("measures", {}).items()
        },
        spec.get("derived", {}),
    )

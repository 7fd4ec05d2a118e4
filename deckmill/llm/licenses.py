"""Find licence texts and notices in documents by matching them against templates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from deckmill.llm.blocks import map_text_blocks, to_utf8_bytes
from deckmill.llm.license_templates import KEY_PHRASES, LICENSE_TEXTS
from deckmill.llm.templates import TemplateAutomaton, split_words

KEY_PHRASE = "key phrase"

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "stop": pa.int64(),
            "label": pa.string(),
            "kind": pa.string(),
            "mandatory_words": pa.int32(),
            "values": pa.list_(pa.struct({"name": pa.string(), "words": pa.string()})),
        }
    )
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": _MATCHES_TYPE})


@dataclass(frozen=True)
class LicenseTemplate:
    """A template for the licence `label`. See `deckmill.llm.templates` for the markup syntax."""

    label: str
    markup: str
    kind: str = "wording"


TEMPLATES = (
    *(
        LicenseTemplate(label, phrase, KEY_PHRASE)
        for label, phrase in KEY_PHRASES.items()
    ),
    *(
        LicenseTemplate(label, markup)
        for label, texts in LICENSE_TEXTS.items()
        for markup in texts
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    text_col: str = "text",
) -> DataFrame:
    """Add `n_words`, `license_matches`, `licenses` and `license_score`, without a shuffle.

    Each match has the template's `label` and `kind`, a zero-based word range [`start`, `stop`), and
    the `values` of its replaceable regions. Matches of different templates may overlap, and are
    sorted by position, then label. `licenses` holds their sorted distinct labels. The score is
    n / (n + 2), where n is the largest mandatory word count of any match, so a full text scores
    higher than a phrase. Null and empty texts have no words, no matches and a score of 0. Rows are
    scanned independently, including duplicates. Empty input returns an empty DataFrame.
    """
    automata = [
        (template, TemplateAutomaton.compile(template.markup)) for template in templates
    ]
    scan = map_text_blocks(
        partial(_scan, automata=automata), from_arrow_type(_SCAN_RESULT_TYPE), text_col
    )
    matches = F.col("license_matches.matches")
    max_mandatory_words = F.coalesce(F.array_max(matches["mandatory_words"]), F.lit(0))
    return docs.withColumn("license_matches", scan).withColumns(
        {
            "n_words": F.col("license_matches.n_words"),
            "license_matches": matches,
            "licenses": F.sort_array(F.array_distinct(matches["label"])),
            "license_score": max_mandatory_words / (max_mandatory_words + 2),
        }
    )


def _scan(
    texts: pa.Array, automata: Sequence[tuple[LicenseTemplate, TemplateAutomaton]]
) -> pa.Array:
    results = []
    for text in to_utf8_bytes(texts):
        words = split_words(text)
        word_set = set(words)
        matches = [
            (
                match.start,
                match.stop,
                template.label,
                template.kind,
                len(mandatory),
                match.values,
            )
            for template, automaton in automata
            if all(map(word_set.__contains__, mandatory := automaton.mandatory))
            for match in automaton.search(words)
        ]
        results.append((len(words), sorted(matches)))
    return pa.array(results, _SCAN_RESULT_TYPE)

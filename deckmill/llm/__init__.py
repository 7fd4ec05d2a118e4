"""Operators that turn a raw text corpus into training data for language models.

All operators follow the same conventions. Null text is treated as an empty string unless documented
otherwise, and texts are processed in full. Output columns overwrite input columns of the same name;
all other columns pass through unchanged, regardless of their names.
"""

from deckmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

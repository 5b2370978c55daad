"""Corpus preparation for language-model training: filtering, deduplication, mixing, tokenization and sharding.

Every operator takes and returns DataFrames; ``queries`` applies each one to its input table. Nothing else in the
library depends on this subpackage.
"""

from shelfmark.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

"""Schema validation, publishing and whole-table replacement."""

from tickerlake.sinks.dictionary import DICTIONARY_SCHEMA, create_documented_table, data_dictionary
from tickerlake.sinks.publishing import (
    Publication,
    compare_releases,
    compare_rows,
    describe_published,
    open_published,
    publish,
)

__all__ = [
    "DICTIONARY_SCHEMA",
    "Publication",
    "compare_releases",
    "compare_rows",
    "create_documented_table",
    "data_dictionary",
    "describe_published",
    "open_published",
    "publish",
]

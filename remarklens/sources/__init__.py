"""Sources and sinks: the activity export, stored tables and lexicons."""

from remarklens.sources.lexicons import (
    LEXICON_KINDS,
    bounded_broadcast,
    extend_stop_words,
    load_lexicon,
    read_lexicon,
    stop_set,
)
from remarklens.sources.tables import (
    ACTIVITY_SCHEMA,
    CRM_COLUMNS,
    read_activities,
    read_activities_csv,
    read_table,
    table_path,
    write_table,
)

__all__ = [
    "ACTIVITY_SCHEMA",
    "CRM_COLUMNS",
    "LEXICON_KINDS",
    "bounded_broadcast",
    "extend_stop_words",
    "load_lexicon",
    "read_activities",
    "read_activities_csv",
    "read_lexicon",
    "read_table",
    "stop_set",
    "table_path",
    "write_table",
]

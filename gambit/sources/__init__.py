"""Reading, caching, conforming and writing tables."""

from gambit.sources.tables import query, read_table, table_path
from gambit.sources.files import (
    append_checked,
    conform,
    load_cached,
    read_csv,
    write_csv,
)

__all__ = [
    "append_checked",
    "conform",
    "load_cached",
    "query",
    "read_csv",
    "read_table",
    "table_path",
    "write_csv",
]

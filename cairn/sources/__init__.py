"""Input tables and delimited text readers."""
from cairn.sources.tables import (
    HOUSES, INPUT_TABLES, PAIRS, PASSENGERS, RATINGS, TITLES, read_table, table_path,
)

__all__ = [
    
     "HOUSES", "INPUT_TABLES", "PAIRS", "PASSENGERS",
    "RATINGS", "TITLES", "read_table", "table_path",
]

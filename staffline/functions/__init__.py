"""Column expressions used by the operators; all run inside the JVM."""

from staffline.functions.instants import (
    parse_instant,
    process_date_of,
    lag_days,
    year_start,
)
from staffline.functions.names import normal_name, nfc

__all__ = [
    "parse_instant",
    "process_date_of",
    "lag_days",
    "year_start",
    "normal_name",
    "nfc",
]

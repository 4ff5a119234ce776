"""Column-level functions: each takes and returns a Spark ``Column``."""

from tracelab.functions.scalars import (
    DECIMAL_TEXT,
    combine_date_time,
    epoch_seconds,
    matches,
    recode,
    round_even,
    short_id,
    stamp_epoch,
    stamp_to_timestamp,
    to_number,
)

__all__ = [
    "DECIMAL_TEXT",
    "combine_date_time",
    "epoch_seconds",
    "matches",
    "recode",
    "round_even",
    "short_id",
    "stamp_epoch",
    "stamp_to_timestamp",
    "to_number",
]

"""Column-to-column functions, all built from Spark's own expressions.

They run inside whole-stage code generation; none needs a Python UDF.
"""

from starmart.functions.dates import from_sas_days, parse_date, season_of, SEASONS
from starmart.functions.keys import hash_key
from starmart.functions.numeric import (
    round_half_away,
    round_half_even,
    to_int,
    to_number,
    to_whole_decimal,
)
from starmart.functions.text import id_to_text, is_nonempty, recode, split_once, user_id
from starmart.functions.time import calendar_parts, from_epoch_ms, from_epoch_ms_seconds

__all__ = [
    "SEASONS", "calendar_parts", "from_epoch_ms", "from_epoch_ms_seconds", "from_sas_days",
    "hash_key", "id_to_text", "is_nonempty", "parse_date", "recode", "round_half_away",
    "round_half_even", "season_of", "split_once", "to_int", "to_number", "to_whole_decimal",
    "user_id",
]

"""Column functions with the semantics the loads and reports need.

All are compositions of built-in Spark expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from quarry.functions.hashing import new_id, row_checksum, seeded_draw, seeded_rand
from quarry.functions.numeric import cast_decimal, math_abs, math_modulo
from quarry.functions.strings import (cast_text, str_concat, str_plus, str_quotename,
                                      str_replace, str_replicate, str_substring)
from quarry.functions.temporal import current_time, date_add_days, days_between

__all__ = [
    "cast_decimal", "cast_text", "current_time", "date_add_days", "days_between",
    "math_abs", "math_modulo", "new_id", "row_checksum", "seeded_draw", "seeded_rand",
    "str_concat", "str_plus", "str_quotename", "str_replace", "str_replicate",
    "str_substring",
]

"""Column expressions built only from Spark's own functions.

Everything here returns a ``Column`` and stays inside whole-stage code
generation: no Python UDF is involved.
"""

from portwatch.functions.dates import (
    DAY_ZERO,
    iso_date,
    mmddyyyy_date,
    sas_date,
    sas_day,
)
from portwatch.functions.numbers import (
    as_number,
    as_whole_number,
    celsius_to_fahrenheit,
)
from portwatch.functions.rows import row_digest
from portwatch.functions.text import blank_to_null, starts_with_any

__all__ = [
    "DAY_ZERO",
    "as_number",
    "as_whole_number",
    "blank_to_null",
    "celsius_to_fahrenheit",
    "iso_date",
    "mmddyyyy_date",
    "row_digest",
    "sas_date",
    "sas_day",
    "starts_with_any",
]

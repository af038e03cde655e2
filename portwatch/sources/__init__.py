"""Reading inputs, writing warehouse tables and registering them as views."""

from portwatch.sources.catalog import read_warehouse_table, register_views
from portwatch.sources.inputs import (
    read_csv_text,
    read_demographics_csv,
    read_input,
    read_inputs,
    require_columns,
)
from portwatch.sources.sinks import write_table
from portwatch.sources.storage import shared_dir

__all__ = [
    "read_csv_text",
    "read_demographics_csv",
    "read_input",
    "read_inputs",
    "read_warehouse_table",
    "register_views",
    "require_columns",
    "shared_dir",
    "write_table",
]

"""Named jobs over an input folder.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``<root>/<name>.parquet``) and returns a DataFrame.  Jobs that write take
an output folder too; without one they use a new folder under the
session's checkpoint directory.
"""

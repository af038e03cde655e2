"""portwatch: an arrivals warehouse on Spark.

Turns visitor-arrival records, the code lists that decode them, city
demographics and monthly city temperatures into a checked star-schema
warehouse, and answers questions about arrivals with DataFrames.

Packages:

* ``functions``  column expressions (date decoding, number parsing, units)
* ``sources``    reading inputs, writing and registering warehouse tables
* ``operators``  DataFrame-to-DataFrame building blocks (tables, joins, checks)
* ``plans``      named jobs over an input folder: builds, reports, analytics
* ``streaming``  Structured Streaming loads and running counts
"""

__version__ = "0.1.0"

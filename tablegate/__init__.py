"""tablegate: data quality, environment regression and release validation on Spark.

Every operator takes DataFrames and returns a lazy DataFrame (or a Column for the
metric builders); only sinks, promotions, migrations and streams run actions.
"""

__version__ = "0.1.0"

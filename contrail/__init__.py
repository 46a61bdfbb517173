"""contrail: a Spark-native bronze/silver/gold pipeline for flight delay and cancellation analytics.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame to DataFrame
building blocks), ``sources`` (tables, catalog sinks, database sink), ``plans`` (the
layer jobs and reports, each taking a Spark session and an input folder) and
``streaming`` (the same jobs over streams of delivered files and corrections).
"""

__version__ = "0.1.0"

"""Predefined jobs over a fleet's input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write use their own scratch space and never modify ``data_dir``. Each module has a matching
``*_sql`` module with equivalent DuckDB SQL, and the tests compare the results of the two.
"""

import datetime

# Default date for jobs that process a single day.
TARGET_DATE = datetime.date(2022, 3, 30)

"""hirelake: job-board analytics on Spark.

Flattens landed job-board API responses (employers, vacancies, currency
dictionaries) into typed tables, validates them against the declared table
rules, converts salary ranges to take-home pay in roubles, and answers ranked
reports. Everything is expressed with the DataFrame API so Catalyst plans it and
the work scales with the cluster.
"""

__all__ = ["schemas", "session"]

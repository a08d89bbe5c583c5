"""flightdeck: a Spark-native engine for flight-operations data.

It lands nested flight records from a paged REST endpoint, flattens and
cleans them, flags unusual delays and durations with a distributed
isolation forest, links airline and airport dimensions, loads a small star
schema and reports on status, delays, durations, routes and traffic.

Every job is a function from DataFrames to a DataFrame, so Catalyst plans
the whole chain; jobs that read tables take the folder holding them.
"""

__all__ = ["schemas"]

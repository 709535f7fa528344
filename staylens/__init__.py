"""Rental-market analytics on Spark DataFrames.

Listings, availability calendars, reviews and neighbourhood boundaries are
profiled, aggregated per city, host and guest, assigned to neighbourhoods
by a distributed point-in-polygon join and exported, all as Spark plans.
"""

__version__ = "0.1.0"

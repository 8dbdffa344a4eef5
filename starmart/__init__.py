"""starmart: dimensional-analytics jobs on Spark.

Reads raw song catalogs, listening logs, arrival records and the airport, city and
temperature sources they are modelled against; cleans and reshapes them into star
schemas and query-shaped lookup tables; loads them in full, incrementally or under
upsert rules; and profiles and checks the results. Everything runs as Spark
DataFrame plans, so the same code serves a laptop and a large cluster.
"""

__all__ = ["session"]

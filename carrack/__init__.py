"""carrack: monthly bilateral trade analytics on Spark.

Ingest raw customs extracts and statistics-office CSV files, roll them up to
HS4 products, enrich them with lagged exchange rates, commodity prices and
national-accounts indicators, and forecast next month's value of every
product, partner and flow with a seasonal baseline corrected by one robust
regression.  Every step is a DataFrame transformation; the package holds no
data and names no data folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

"""almanac: yearly panel analytics on Spark.

The library turns raw yearly account rows (one measure per place and year,
delivered as overlapping file vintages) into cleaned silver tables, gold
reports, quality checks and register-aware panels.  Every transformation is a
lazy ``DataFrame -> DataFrame`` function built from Spark's own expressions;
jobs in :mod:`almanac.plans` wire them to tables on storage.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

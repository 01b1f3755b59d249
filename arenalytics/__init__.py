"""Analytics for a network of VR game venues, built on Spark DataFrames.

The package prepares play-session logs (cleaning, place, subdivision,
calendar and public-holiday enrichment), reports venue attendance and data
quality, and turns scraped listing files and stored web pages into one
geocoded competitor catalogue with map-ready tables.

Layout:

* ``sources``   -- readers and writers with declared schemas.
* ``functions`` -- Column-level helpers (text, calendar, geometry, JSON).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- named jobs of (spark, tables_dir) that read the input
  tables and return a result DataFrame.
* ``streaming`` -- incremental versions of the session and catalogue jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

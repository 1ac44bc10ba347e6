"""pitchlog: football match-event data work on Spark.

Saved match pages go in; typed event tables come out, loaded incrementally
in batch or as a stream, with bad pages set aside. On top of the stored
tables sit the analytical jobs: results, standings, pass networks, shot
models and data-quality reports.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

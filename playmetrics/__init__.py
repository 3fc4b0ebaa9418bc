"""Product analytics on listening events, written for Spark.

A *stream* is one play of a track. Plays have no id, so identical rows are separate plays and
nothing in this package deduplicates them.
"""

__version__ = "0.1.0"

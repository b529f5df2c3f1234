"""gambit: exploratory analysis and data-quality jobs on Spark DataFrames.

Sub-packages:

* ``sources``   - reading, caching, conforming and writing tables.
* ``functions`` - column expressions (parsing, recoding, binning, rounding).
* ``operators`` - table-agnostic DataFrame -> DataFrame operators: profiling,
  constraints, relational helpers, skew-aware windows, reshaping, statistics,
  statistical tests and chart tables.
* ``plans``     - the named analyses built from the operators: the chess-games
  warehouse and its questions, and the climate, catalogue and health studies.
* ``streaming`` - incremental loads of the games table with Structured Streaming.
"""

__version__ = "0.1.0"

"""pitchside: league standings from football match results, as Spark DataFrame jobs.

The library turns an archive of match results (one row per match, many leagues and
seasons) into ranked league tables as of any date: overall, home and away records,
points, goals, per-match rates, form over the latest ten matches and the current
streak.  Every step is a DataFrame transform built from Spark's own column functions,
so one job covers a single competition or a whole archive of leagues, seasons and
cutoff dates.

Subpackages:

* ``functions`` - column expressions (result codes, dates, text formats, CSV fields).
* ``operators`` - per-team building blocks (team rows, tallies, form, rates, ranking).
* ``plans``     - whole standings jobs (one date, all seasons, many dates, timelines).
* ``sources``   - the typed archive, raw CSV deliveries and the standings export.
* ``streaming`` - Structured Streaming jobs over live result events and file deliveries.
* ``jobs``      - one entry point per named query, taking ``(spark, tables_dir)``.
"""

from pitchside.rules import Rules

__all__ = ["Rules"]
__version__ = "0.1.0"

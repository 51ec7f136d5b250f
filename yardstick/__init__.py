"""yardstick: performance-indicator scorecards on Apache Spark.

The library learns how much of each cumulative indicator's annual total is
usually reached part-way through the fiscal year, projects the current year,
judges every projection against its target and its one-, three- and five-year
history, and rolls the verdicts up by budget unit and agency beside staff
vacancy rates.  It also audits the source's "additive" tags by the shape of
each series and proposes corrections.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark's own functions, so Catalyst plans the work and executors do it.
"""

from yardstick.config import ScoringConfig

__all__ = ["ScoringConfig"]

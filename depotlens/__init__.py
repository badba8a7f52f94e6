"""depotlens: delivery, sales, fleet and cost analytics for multi-store retailers on Spark.

Every report is a lazy DataFrame transformation over the raw tables of a chain
of stores that delivers with its own fleet. Nothing is collected to the
driver; the reports cover all stores at once.
"""

from depotlens.rules import DEFAULT_PERIOD, Period, Rules

__all__ = ["DEFAULT_PERIOD", "Period", "Rules"]

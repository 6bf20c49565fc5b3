"""Stage, audit, clean and report on taxi trip records with Apache Spark."""

from curbline.settings import DateRange, Rules, Selection, Tariff

__all__ = ["DateRange", "Rules", "Selection", "Tariff"]

"""Moorline: port calls and fleet analytics from AIS position reports, on Apache Spark."""

from moorline.rules import Rules

__all__ = ["Rules"]
__version__ = "0.1.0"

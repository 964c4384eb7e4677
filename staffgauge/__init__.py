"""Staffing analytics on Spark.

Turns raw timesheets into an answer to one question: for a given task, who is
most skilled and most available?  Every stage is a plain DataFrame function, so
Catalyst plans the whole chain and the work runs on the executors.
"""

from staffgauge.config import Config

__all__ = ["Config"]

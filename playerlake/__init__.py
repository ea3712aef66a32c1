"""playerlake: player and marketing analytics as Spark DataFrame jobs.

Operators are plain ``DataFrame -> DataFrame`` functions grouped by domain in
:mod:`playerlake.operators`; :mod:`playerlake.plans` composes them into the
named jobs that read a folder of source tables; :mod:`playerlake.streaming`
holds the Structured Streaming twins of the hourly batch jobs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

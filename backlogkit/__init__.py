"""Work-order backlog analytics on Spark.

Feeds of maintenance work-order lines arrive with inconsistent headers, date
formats and status wording. This package cleans the lines, consolidates them
into one record per order, attributes orders to clients, and reports backlog
size, overdue orders, age, monthly intake, hold durations and ranked
breakdowns with drill-through. Every step is a lazy DataFrame transformation;
the refresh runs as a Structured Streaming job that only ever publishes
figures from a complete feed snapshot.
"""

__version__ = "0.1.0"

"""martflow: a Spark-native real-time e-commerce warehouse.

Turns app-log messages and database change messages into cleaned facts, dimensions,
ten-second rollups and dashboard answers, as batch DataFrame jobs and Structured
Streaming queries.

Layout:
    sources/    readers of the raw tables and writers of the warehouse tables
    functions/  column expressions: lenient casts, JSON layouts, time helpers, text
    operators/  DataFrame -> DataFrame transformations, one module per domain
    plans/      jobs that read the input tables from a folder and compose operators
    streaming/  the streaming forms of the stateful jobs
"""

__version__ = "0.1.0"

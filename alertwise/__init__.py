"""alertwise: rule-based risk scoring of e-commerce payments and alert reporting on Spark.

Transactions arrive as JSON messages (a stream or a landed table) or as a typed
history table. Four weighted rules give each one a score, a risk level and the
list of fired rules; those scoring 3 or more become alerts, written as CSV part
files. Reports over the alert archive (headline figures, breakdowns, histogram,
correlations, newest alerts) and data-quality checks over the raw feed are all
distributed DataFrame queries. The same scoring code serves batch and
Structured Streaming.
"""

__version__ = "0.1.0"

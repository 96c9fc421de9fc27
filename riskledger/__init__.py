"""Account-risk analytics on Spark.

Turns a log of money transfers into per-account behavioural features, builds labelled
training sets, routes transfers against an alert list (in batch or as a stream), and
trains, evaluates and applies a gradient-boosted classifier. Every job is a Spark
DataFrame plan; nothing is collected to the driver except bounded summaries.
"""

__all__ = ["schemas", "session"]

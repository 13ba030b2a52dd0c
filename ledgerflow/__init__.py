"""ledgerflow: transaction and customer-changelog analytics on Spark.

Batch DataFrame jobs and Structured Streaming jobs over keyed topics of bank
transactions and customer upserts: CSV loading and publishing, SQL over a
topic, routing, running counts and shares, event-time windows with lateness,
and enrichment of every transaction with the customer version current at its
arrival.  Every job is a plan of built-in DataFrame operators; the streaming
jobs add two stateful processors and one micro-batch writer.
"""

__all__ = ["session", "schemas"]

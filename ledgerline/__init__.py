"""ledgerline: a Spark pipeline for payment events.

It lands JSON payment messages from a topic, flattens them into a typed raw
table, keeps staging tables and a star schema of customers, devices,
merchants and transactions current incrementally, and summarises fraud
labels and scores per customer, plus monitoring and analysis jobs over the
same data. Every job is a DataFrame plan; see :mod:`ledgerline.jobs`.
"""

__version__ = "0.1.0"

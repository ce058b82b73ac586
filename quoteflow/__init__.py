"""quoteflow: a Spark-native ELT engine for consumer-lending quote feeds.

Raw CSV loads are appended to a raw table, cleaned and typed into a staging
table, split into a quote fact and application and customer dimensions,
and rolled up into reporting tables that are checked for duplicate and
missing keys.  Every step is a DataFrame function, so Catalyst plans the
work and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"

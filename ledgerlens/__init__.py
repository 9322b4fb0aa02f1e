"""ledgerlens: a Spark-native ledger analytics library.

Bank and card statements arrive with differing column layouts. ledgerlens turns
them into one typed ledger, categorizes transactions with keyword rules and
MLlib models, finds near-duplicate charges by date, amount and description,
and produces summary tables and exports, in batch or as a Structured Stream.

Every operator is a function from DataFrames to a DataFrame, so Catalyst
plans the whole job and the work spreads over the cluster.
"""

__version__ = "0.1.0"

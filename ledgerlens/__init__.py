"""ledgerlens: loan-risk analytics on Spark.

Turns a bank's transaction ledger into per-loan and per-account features,
profiles and tests those features against repayment, segments loans with PCA
and clustering, trains and evaluates repayment classifiers, and sizes and
scores loan offers for accounts that have no loan.  Every step is a Spark
DataFrame or MLlib operation, so the same code runs on a laptop and on a
cluster.
"""

__version__ = "0.1.0"

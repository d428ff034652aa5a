"""Subscription churn analytics on PySpark.

From raw exports of members, payments and daily listening, the package builds point-in-time feature tables,
profiles the data, and trains and applies classifiers that predict each member's churn probability.
"""

__version__ = "0.1.0"

"""Marketplace analytics on Spark.

Delivery scorecards, customer counts, review trends, seller and customer
geography and review word statistics over the marketplace's order, buyer,
review, seller, product, payment and geolocation tables, expressed as
DataFrame jobs so that they scale with the cluster.
"""

__version__ = "0.1.0"

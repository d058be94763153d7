"""Basket and coupon analytics on Spark: features, purchase models and coupon plans."""

__version__ = "0.1.0"

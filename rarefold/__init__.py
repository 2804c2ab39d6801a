"""Rare-event risk analytics on Spark: payment fraud, credit default and booster landings."""

__version__ = "0.1.0"

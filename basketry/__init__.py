"""Spark-native data platform for an online shop: raw sources to marts."""

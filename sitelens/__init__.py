"""Spark-native web and marketing analytics over one wide event log."""

"""Reusable DataFrame stages that the reports are built from."""

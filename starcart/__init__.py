"""Starcart uses Spark to turn the CSV export of an online marketplace into a star schema.

Start with ``starcart.plans.refresh`` for the full rebuild, or run ``python -m starcart --help``.
"""

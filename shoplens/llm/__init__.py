"""Preparing training text: scans, near-duplicates, quality, mixing, formatting and search.

Each module holds one operator with its own general interface; ``queries``
applies them to a folder of tables.
"""

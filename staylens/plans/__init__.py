"""Whole jobs: each reads a store folder, composes operators and returns or writes tables.

Every function here takes ``(spark, root)`` where ``root`` is the folder that
holds the store's tables, plus optional keyword parameters.
"""

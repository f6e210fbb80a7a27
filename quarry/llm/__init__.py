"""Preparation of training text: filtering, near-duplicate removal, mixing,
sharding and packing of document collections.

Operators take a DataFrame and column names; each module also holds the job
``name(spark, root)`` that applies its operator to a stored table.
"""

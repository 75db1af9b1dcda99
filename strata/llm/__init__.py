"""Training-data operators: deduplication, filtering, scoring, formatting, mixing and tokenising.

Each module holds one operator with its own interface, and a thin function of
``(spark, folder)`` that applies it to the folder's tables.
"""

"""Preparing text corpora for language-model training.

Each module holds one operator; ``jobs`` applies them to the tables of a folder.
Row-wise work runs in Arrow batches on the executors, everything that relates
rows to each other goes through Spark joins, groupings and shuffles.
"""

"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of texts; ``queries`` applies them
to a folder of input tables. Spark partitions and shuffles the rows, and NumPy
works on one bounded block of texts at a time inside the tasks.
"""

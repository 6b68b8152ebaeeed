"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a general function over any DataFrame of the right
shape, and a thin job ``(spark, tables_dir)`` that applies it to a whole table.
"""

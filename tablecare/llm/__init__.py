"""Operators for preparing language-model training data from text tables.

Each module holds one operator with a general interface over any DataFrame;
``jobs`` holds the ``(spark, data_dir)`` entry points over the text tables.
"""

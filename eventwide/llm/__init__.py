"""Jobs that prepare text corpora for language-model training.

Each module holds one operation on its own DataFrames; ``queries`` applies them to the tables
of one folder. Nothing outside this package imports it.
"""

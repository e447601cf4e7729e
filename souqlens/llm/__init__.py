"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes a table of documents (an id column and a text column, other columns
are left alone) and returns a DataFrame. `jobs` holds one ready-made job per operator.
"""

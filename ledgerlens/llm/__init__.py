"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator as a function from DataFrames to a DataFrame and
the job that applies it to the tables of a corpus folder.
"""

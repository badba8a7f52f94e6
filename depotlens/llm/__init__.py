"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface (frames and column
names in, a frame out) and the job that applies it to a folder of tables.
"""

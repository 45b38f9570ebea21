"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``*_job(spark, data_dir)`` functions apply it
to the ``documents`` (or ``embeddings``) table of a data folder.
"""

"""Operators that prepare text for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (or pages, or
vectors); ``queries`` applies them to the tables of a data folder with the
parameters meant for production.
"""

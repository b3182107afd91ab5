"""Text operators for preparing large training corpora.

Each module holds one operator over a table of documents (or web pages) and a
ready-to-run job that applies it to the tables of a folder.
"""

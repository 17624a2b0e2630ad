"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (an id column and a
text column); :mod:`marquee.llm.queries` applies them to a folder of tables.
"""

"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents and names the columns it reads.
It never looks at other columns, so extra columns of any name do no harm.
"""

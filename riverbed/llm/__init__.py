"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its general interface (DataFrame in, DataFrame
out) and, at its end, the job that applies it to a folder of tables. Documents have
the columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; operators read
only the columns they name, so further columns never interfere.
"""

"""Operators that turn a crawled corpus into training data for language models.

Documents are rows with a ``doc_id``, which must be an integer, and a ``text``. Unless an
operator says otherwise:

* null text is treated as empty, and an empty table gives an empty result;
* text is never truncated: a very long document is processed whole and must fit in one task's memory;
* ids may be duplicated or null, and a duplicate row counts as a separate document;
* other columns are never read, whatever their names. Where an operator returns its input
  columns, the columns it adds overwrite any of the same name.
"""

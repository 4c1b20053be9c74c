"""Prepare a text corpus for training language models: deduplicate, filter, search, archive and mix it.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator states otherwise:

* every row is a document, including duplicate rows and rows with a null id;
* null text is treated as empty, and text is never truncated, regardless of length;
* empty input produces an empty result;
* extra input columns never affect a result. Operators that add columns to their input pass the extra
  columns through, except that an added column replaces an input column of the same name.
"""

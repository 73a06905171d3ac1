"""Prepare text corpora for language-model training: extract, audit, score, filter and mix.

A *documents* DataFrame has ``doc_id`` (an integer), ``text`` and any extra columns. Unless an
operator documents otherwise:

- null text is treated as empty, and text is never truncated, regardless of length;
- each input row is a separate document, even if its ``doc_id`` is null or duplicated;
- empty input produces an empty result with the usual schema;
- extra columns never affect a result. If an operator passes them through, any column it adds
  overwrites an input column of the same name.

Intermediate tables are written to ``spark.checkpoint.dir``, so completed steps survive executor
loss. Write the result inside ``scratch_scope`` to clean them up before the application ends.
"""

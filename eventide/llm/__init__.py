"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames; :mod:`eventide.llm.queries` has
thin jobs that apply them to the tables of a data folder. Documents are rows
with an integer ``doc_id`` and a ``text``; other columns pass through or are
ignored. Rules that hold for every operator:

* a null text counts as an empty one, and whole texts are processed;
* an empty table gives an empty result with the same columns;
* extra columns of the input never change a result.
"""

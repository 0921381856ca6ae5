"""Operators that prepare text corpora for language-model training.

Each module holds one operator; :mod:`tourwise.llm.jobs` applies them to whole tables. Nothing else in
the library depends on this package.
"""

"""Preparing text corpora for language-model training: filters, near-duplicate search, scores and mixing.

Each module holds one operator with a general interface; ``stratalake.llm.jobs``
applies the operators to the text tables of a data folder.
"""

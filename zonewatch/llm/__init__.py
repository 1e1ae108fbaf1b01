"""Operators for preparing large text corpora: deduplication, counting, scanning, scoring, mixing and packing.

Each operator takes DataFrames with ``doc_id`` and ``text`` columns (other
columns pass by unless an operator says otherwise) and returns a DataFrame.
"""

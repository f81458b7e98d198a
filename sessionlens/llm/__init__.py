"""Preparing text corpora for language-model training: filtering, deduplication, decontamination,
secret scanning, scoring and packing.  Every operator works on DataFrames of whole documents.
"""

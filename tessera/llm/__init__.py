"""Preparing text corpora for language-model training.

Each module holds one operation on a ``documents`` table (``doc_id``, ``text`` and any
further columns): fingerprints, quality scores, license scans, language identification,
repeated-passage removal, sequence packing, byte-pair encoding, near and exact
duplicates, and sharding. ``jobs`` runs them over a source folder.
"""

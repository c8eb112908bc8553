"""Warehouse index tables that make the cost of an update or lookup scale with its input, not with the stored data.

============  ==========================================================================
``tokens``    Finds stored applicants that are candidate matches for new ones.
``records``   Stores tokenized records by block for similarity lookups on a few ids.
``digests``   Identifies which rows of a batch already exist in a table, and their ids.
============  ==========================================================================
"""

"""Prepare text corpora for training language models.

=====================  ===============================================================================
``personal_data``      Detects PII (e-mail addresses, numbers, names) with a weakly supervised classifier.
``url_filter``         Filters URLs against a list of any size, with a blocked Bloom filter as prefilter.
``simhash``            Clusters near-duplicate texts by the Hamming distance of their fingerprints.
``decontamination``    Detects benchmark items inside documents.
``language``           Identifies a text's language by which dictionary compresses it best.
``embeddings``         Clusters near-duplicate vectors within k-means cells.
``licenses``           Detects licence notices and licence texts inside documents.
``token_counts``       Counts the tokens of each document in flat token files.
``boilerplate``        Removes the lines that a site repeats on many of its pages.
``mixing``             Upsamples or downsamples sources to their target weights.
``substrings``         Deduplicates exact substrings, keeping the first occurrence.
``collocations``       Mines the phrases whose parts rarely occur separately.
``periodic_runs``      Collapses consecutive repetitions within a text.
=====================  ===============================================================================

An operator that returns its input's columns passes all of them through, whatever their names and types. A column
that it adds replaces an input column of the same name. Nothing else in the library depends on this package.
"""

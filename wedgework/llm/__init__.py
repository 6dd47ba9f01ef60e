"""Prepare text corpora for training language models.

Nothing else in the library depends on this package. It requires the ``wedgework[llm]`` extra.

=====================  ==========================================================================
``quality``            check documents against a table of quality thresholds
``classifier``         score documents with a model trained on labeled data
``urls``               allow or block pages by a list of URLs and prefixes
``licenses``           detect license notices
``near_duplicates``    group documents with similar sets of word shingles
``repeats``            remove duplicate passages
``decontamination``    find and remove benchmark text
``clustering``         cluster embeddings with k-means
``mixing``             resample documents so that sources meet target weights
``chat``               format conversations with a loss mask
``prefix_trie``        merge conversations that share a prefix
``token_counts``       count tokens
``token_files``        write and read compressed shards of token ids
``queries``            run each of these on a directory of Parquet tables
=====================  ==========================================================================
"""

"""Preparation of text corpora for language-model training.

Each module holds one operator; ``queries`` applies them to whole tables:

- ``quality_rules``: n-gram log-likelihood ratio against trusted text
- ``quality_classifier``: random-indexing word vectors and a small network
- ``line_dedup``: lines that many documents repeat
- ``ngram_join``: near-duplicate documents by shared word n-grams
- ``source_mixing``: selection by target weights over a tree of sources
- ``byte_bpe``: byte-level BPE encoding and decoding
- ``neighbour_graph``: approximate nearest neighbours
- ``warc_archive``: WARC archives and their merged capture index
- ``license_scan``: license statements in texts
- ``url_filter``: URL verdicts from rules and path templates
- ``prefix_trie``: what conversations share at their beginning
- ``sequence_packing``: documents packed into sequences of equal length
- ``phrase_mining``: phrases that occur more often than chance
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the Python workers by value, so the
# executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

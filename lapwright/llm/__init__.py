"""Prepare text corpora for LLM training: filtering, deduplication, scanning, tokenization and sequence packing.

Operators take a DataFrame with `doc_id` (integer) and `text` columns. Nothing else in lapwright imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need lapwright installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

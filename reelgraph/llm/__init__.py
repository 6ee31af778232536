"""Text preprocessing for language-model training: filtering, deduplication, tokenization, search and archives.

Operators take a DataFrame of documents with `doc_id` (bigint) and `text` columns, and process whole texts. Each one
documents how it handles nulls, duplicates and extra columns. Pass a materialized table, as most operators scan it
several times and a retried task must see the same rows. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

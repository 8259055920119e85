"""Prepare a text corpus for language model training: cleaning, deduplication, tokenization and sharding.

Nothing else in the library imports this package. Its operators take a DataFrame of documents with
`doc_id` and `text` columns, and follow these conventions unless documented otherwise:

* Null text is treated as an empty string, and text is never truncated.
* Each input row produces one output row, including duplicate rows and rows with null or duplicate ids.
* Empty input produces an empty result with the usual schema.
* Extra columns are ignored regardless of their names. Filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies installed but not the library itself.
# Classes are serialized with all their methods, so model training lives in module-level functions instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

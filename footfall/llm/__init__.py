"""Prepare text corpora for language model training: filtering, deduplication, sanitisation, mixing and formatting.

All operators follow these conventions:

- Documents have the columns ``doc_id`` and ``text``. Null text is treated as empty, and texts are processed in full.
- Per-document operators preserve every row and column, including duplicate rows and null ids,
  and append their own columns, overwriting input columns of the same name.
- Cross-document operators return only their own columns, with one row per ``doc_id``.
  Rows with a null id are ignored, and duplicate ids resolve to the row with the lexicographically greatest text.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

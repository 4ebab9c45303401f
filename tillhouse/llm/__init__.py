"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. All operators follow these input conventions:

- A document is a row with an integer ``doc_id`` and a ``text``. Other columns are ignored unless
  an operator explicitly uses them, so they can have any name.
- Null text is treated as empty. Text is processed in full, regardless of length.
- Rows with a null ``doc_id`` cannot be referenced and are dropped. Rows that share a ``doc_id``
  are deduplicated, keeping the maximum ``text``.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's helpers by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

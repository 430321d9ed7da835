"""Operators that prepare text corpora for training language models.

They share these conventions:

- A document table has ``doc_id`` and ``text`` columns; every operator accepts custom column names.
- Null text is treated as empty, and text is never truncated.
- Extra columns never affect an operator, regardless of their names. Functions that filter or transform
  documents pass them through, and functions that report on documents drop them.
- An empty input returns an empty result with the usual schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

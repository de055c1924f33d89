"""Operators that prepare a text corpus for language model training.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* every input row produces a result, so duplicate rows produce duplicate results, and rows that
  share an id are each evaluated on their own text;
* null ids sort after all non-null ids;
* empty input produces an empty result with the usual schema;
* extra columns never affect the result, regardless of their names. Operators that return their
  input rows pass them through, overwriting only those that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

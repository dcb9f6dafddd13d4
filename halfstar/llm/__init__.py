"""Text corpus preprocessing for language model training.

All operators in this package follow these conventions; their docstrings cover anything specific.

* A **document** is identified by its ``doc_id`` and ``text``. A null id is treated like any other.
  Rows with the same id and text are duplicates of one document, and each receives its result.
* Null text is treated as an empty string. Texts are never truncated.
* Ties between documents are broken by ascending ``doc_id``, nulls first.
* An empty input produces an empty result with the usual schema.
* Extra input columns never affect a result. Operators that add columns preserve the input columns,
  except that a new column overwrites an existing one of the same name.

Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text for training language models.

They take documents with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and every text is processed in full;
- each row is a separate document, even if its ``doc_id`` is null or duplicated;
- empty input produces an empty result with the usual schema;
- other columns are ignored. ``with_...`` functions preserve them, but overwrite any that share an output column's name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

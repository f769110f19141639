"""Purchase classifiers: bagged trees, boosted trees and a two-tower network.

A *learner* holds hyperparameters and implements ``fit``, which returns a *model* with ``transform``. Both take examples
with ``customer_features`` and ``article_features``. Rows stay on the executors; only parameters are collected.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

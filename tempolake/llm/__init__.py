"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. `queries` applies each operator to its table.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

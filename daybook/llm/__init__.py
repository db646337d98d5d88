"""Operators that turn raw documents, pages, vectors and chats into training data.

Nothing else in the library imports this package. Its operators follow shared conventions. Those
that add columns preserve the input columns, overwriting any with the same name. Those that return
a new schema ignore unused input columns. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with the tasks, so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

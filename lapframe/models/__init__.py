"""Models of finishing position: least squares, forests, boosted trees and an embedding network."""

import sys

from pyspark import cloudpickle

# These are the only modules with code that runs in Python workers. Pickling them by value ships that code with
# each task, so executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

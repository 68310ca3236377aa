"""Text preprocessing for LLM training: filtering, deduplication, decontamination, tokenization and sharding.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize worker code with each task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

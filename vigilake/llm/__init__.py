"""Text corpus preparation for language models: filtering, deduplication and mixing."""

import sys

from pyspark import cloudpickle

# Serialize this package with each task so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

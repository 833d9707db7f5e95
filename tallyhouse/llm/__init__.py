"""Text corpus preprocessing for language model training.

The operators take documents as a DataFrame with ``doc_id`` and ``text`` columns. The rest of the
library does not depend on them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

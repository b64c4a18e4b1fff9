"""Text preparation for language-model training: filtering, deduplication, scoring and encoding.

Document tables have ``doc_id`` and ``text`` columns. Nothing else in the library imports this
package. Its task code is pickled by value, so it does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operations on text corpora: tokenising, filtering, deduplication, privacy and packing.

Functions of this package that run inside tasks are sent along with them, so executors need Python
with numpy and pyarrow but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

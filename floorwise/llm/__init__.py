"""Text preprocessing for language-model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with a `text` column. Those that compare documents also
require an integer `doc_id`. Other columns may have any names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

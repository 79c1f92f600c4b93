"""Text corpus preprocessing for language model training: filtering, deduplication, redaction, packing, sharding.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column, and share these rules:

- Null text is treated as an empty string. Rows with a null `doc_id` are dropped.
- Other columns are never read, so their names and null values have no effect.
- Documents are processed whole. Task memory scales with the longest document, not with the corpus size.
- Empty input produces an empty result with the same output schema.

Each operator documents how it handles ties and duplicate `doc_id` values.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Prepare text corpora for language-model training: extract, filter, deduplicate, decontaminate, tokenise.

Document operators read the columns ``doc_id`` (an integer) and ``text``. Unless documented
otherwise, they all handle edge cases the same way:

* null text is treated as empty, and long text is never truncated;
* invalid UTF-8 bytes are read as U+FFFD;
* every input row produces one output row, and duplicate rows get the same result;
* an empty input produces an empty result with the usual schema;
* other columns are never read. Where they are passed through, an output column replaces one of the same name.

Task code is pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

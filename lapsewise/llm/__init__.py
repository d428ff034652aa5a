"""Operators that turn raw web text into training data for language models.

| Module       | What it does                                                    |
|--------------|-----------------------------------------------------------------|
| `warc`       | Writes and reads web archives with page deduplication           |
| `html_text`  | Extracts the main text of web pages                             |
| `language`   | Identifies the language of texts                                |
| `importance` | Selects the documents that resemble a trusted target corpus     |
| `jaccard`    | Groups near-duplicate texts by word-shingle Jaccard similarity  |
| `cosine`     | Groups near-duplicate embeddings by cosine similarity           |
| `search`     | Runs exact maximum inner product search for a set of queries    |
| `pii`        | Detects and redacts personally identifiable information         |
| `mixing`     | Upsamples and downsamples documents to target source weights    |
| `packing`    | Tokenizes documents and packs them into sequences of equal cost |

`queries` applies each to a whole table. The other modules are stages named after their operator, or shared utilities:
`tokens`, `shingles`, `encoding`, `spans` and `dom` parse text; `trees` and `calibration` define models; `groups`,
`bundles`, `vectors` and `shipping` transfer data between tasks.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code is serialized with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

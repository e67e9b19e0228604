"""Operators for preparing text corpora for language-model training.

* ``sketches``       - document fingerprints and how much two texts share
* ``bpe``            - byte-level BPE encoding and decoding
* ``token_counts``   - token counts without encoding every word again
* ``token_files``    - token ids in ORC files
* ``pages``          - main text of web pages
* ``toxicity``       - toxic-text classifier learned from confirmed examples
* ``simhash``        - near-duplicate groups by SimHash
* ``sharding``       - shards that keep the mixture of sources
* ``licenses``       - licence notices, also misspelt ones
* ``contamination``  - benchmark passages in training documents
* ``piece_bpe``      - encoding and decoding with sentencepiece models
* ``whitening``      - embeddings along their strongest directions (``eigen`` finds these)
* ``spelling``       - words that are a single letter apart, and their usual forms

``jobs`` applies each of them to the tables of a folder.
"""

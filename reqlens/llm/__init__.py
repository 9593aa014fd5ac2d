"""Preparing text, vectors and page lists as training data for language models.

Each module holds one operation over plain DataFrames:

* ``language_id`` - language of a text, by family and then by pairwise linear classifiers.
* ``exact_dedup``, ``simhash``, ``substring_dedup`` - equal texts, nearly equal texts, repeated passages.
* ``embedding_dedup`` - nearly equal vectors.
* ``url_filter`` - allow and block rules over page addresses.
* ``bpe`` - byte-pair encoding and decoding with an existing vocabulary.
* ``pii``, ``secret_scan`` - personal data and credentials in texts.
* ``lexical_search``, ``vector_search`` - the best documents for a text, the nearest vectors to a vector.
* ``filter_audit`` - what quality filters remove, in every order.
* ``mixing`` - sampling documents to target shares of sources, languages and topics.

``components`` (connected components) and ``storage`` (intermediate tables) serve the others, and ``jobs``
runs each operation over a folder of Parquet tables.
"""

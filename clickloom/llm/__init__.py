"""Text corpus preprocessing for language model training.

- Classify: ``language_id``, ``toxicity``, ``quality`` and ``url_filter``
- Deduplicate: ``exact_dedup``, ``ngram_join`` and ``embedding_dedup``
- Tokenize and mix: ``token_counts``, ``sentence_pieces`` and ``mixing``

``queries`` applies each operator to stored tables, and ``saved_models`` persists trained classifiers. Nothing else in
the library depends on this package.
"""

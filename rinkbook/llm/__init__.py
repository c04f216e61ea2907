"""Prepare a text corpus for language-model training.

======================  ==========================================================================
``main_text``           web page content extraction by maximum-scoring subsequence of words and tags
``url_rules``           URL filtering with explicit allow/block rules and mined association rules
``language``            language identification by cross-parsing against suffix automata
``quality``             quality filtering by length, repetition and compression ratio
``secret_ledger``       incremental credential scanning, once per content and rule
``spelling``            grouping of rare spellings with a frequent word at edit distance one
``exact_dedup``         exact deduplication with an extendible-hash index
``lsh_forest``          near-duplicate detection with a MinHash LSH forest and exact verification
``mixing``              source mixing to target weights by weighted fair queueing
``packing``             sequence packing of documents by bin completion
``token_files``         token IDs in flat files with Elias-Fano document boundaries
``whitening``           principal components of embeddings, from the exact characteristic polynomial
``maxscore``            exact top-k search by inner product
======================  ==========================================================================

Every operator takes its input columns as arguments and ignores all others, regardless of their names.
``queries`` applies each operator to a directory of tables. Nothing else in the library depends on this package.
"""

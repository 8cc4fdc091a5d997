"""Text corpus preprocessing for language model training.

======================  ==========================================================================================
``quality``             rule-based quality filtering of documents and hosts
``near_duplicates``     near-duplicate detection with MinHash
``personal_data``       PII such as email addresses and card numbers, and identifiers that appear in their contexts
``licences``            licence notice detection with a trained paragraph classifier
``domain_fit``          document similarity to a target corpus, relative to the full corpus
``neighbours``          approximate nearest neighbour search over embeddings
``mixing``              a sampling schedule that mixes sources in given proportions
``packing``             packing of documents into fixed-length training sequences
``token_store``         token id storage in ORC files
``sharding``            shard placement across racks and regions
``queries``             queries that apply each of these to a directory of tables
======================  ==========================================================================================

Documents are DataFrames with ``doc_id`` (an integer), ``text`` and, where needed, ``source``. A word is a sequence of
characters other than ASCII whitespace.
"""

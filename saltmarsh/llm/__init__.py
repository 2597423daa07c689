"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; the ``*_documents`` functions
apply one to the ``documents`` table of a lake, ``fn(spark, lake_root)``.

* ``sharding``    stable shards by jump consistent hashing
* ``mixing``      source mixtures by Pareto order sampling
* ``syncmers``    document fingerprints from closed syncmers
* ``pseudonyms``  format-preserving Feistel pseudonyms for personal data
* ``passages``    repeated passages by joins of content-defined blocks
* ``suffixes``    repeated byte strings by joins of blocks and suffix grouping
* ``simhash``     near duplicates by multi-index hashing of SimHashes
* ``packing``     best-fit sequence packing with linear grouping
* ``quality``     a factorisation machine that scores text quality
* ``exact``       exact duplicates through a cuckoo-filter index
* ``search``      ranked lexical search over index blocks
* ``interactions``  what text filters remove in every order
* ``pieces``      SentencePiece encoding that keeps the place of every piece
"""

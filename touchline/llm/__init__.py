"""Prepare a text corpus for language model training.

There is one module per operator: ``decontamination``, ``mixing``, ``minhash``, ``pii``,
``sharding``, ``passages``, ``language``, ``quality``, ``embeddings`` and ``lines``. ``queries``
runs each on a directory of Parquet tables. Nothing else in the library depends on this package.

Unless an operator documents otherwise:

- documents have an integer id column and a text column, both with configurable names;
- null text is treated as empty, text is never truncated, and empty input produces empty output;
- other columns pass through, but are overwritten if they share a name with an output column;
- documents are ordered by id, nulls last, with ties broken by a hash of the text.
"""

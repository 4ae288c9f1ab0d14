"""quillcount: text-corpus statistics on Apache Spark, in batch and streaming.

Lines of play text become phrases and words; the engine keeps keyed tables of
phrase sizes, word sizes and word counts and answers top-k and totals
questions over them. See ``quillcount.plans`` for the ready-made queries.
"""

__version__ = "0.1.0"

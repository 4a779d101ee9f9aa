"""wortlaut: German news annotation on Spark.

Reads crawled articles, splits them into sentences and tokens with character
offsets, normalizes tokens, tags parts of speech and lemmas, saves slim
annotations with per-article tag shares, and scores annotations against gold
data.  Every step is a DataFrame job; the tagger's weights and the lemma
dictionary are tables built from a labelled treebank.
"""

__version__ = "0.1.0"

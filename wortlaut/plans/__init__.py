"""Report and analysis jobs over article, prediction, gold and treebank tables."""

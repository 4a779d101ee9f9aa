"""DataFrame-to-DataFrame operators: preparation, segmentation, tagging, lemmas, output, evaluation."""

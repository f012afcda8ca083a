"""Preparing text corpora for training language models: filters, classifiers, de-duplication, mixing, encoding."""

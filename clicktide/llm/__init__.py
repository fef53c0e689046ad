"""Corpus preparation for LLM training: filtering, deduplication, mixing and tokenization."""

from pyspark import cloudpickle

import clicktide

# Pickle this package by value so its code ships with tasks and executors don't need it installed.
cloudpickle.register_pickle_by_value(clicktide)

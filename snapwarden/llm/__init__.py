"""Preparing text for training language models: tokens, scores, duplicates, filters, shards.

Every operator takes and returns DataFrames. Texts are cut into words or tokens inside
tasks, vectorised with numpy over Arrow buffers; whatever has to meet across documents is
shuffled by Spark. Nothing else in the library imports this subpackage.
"""

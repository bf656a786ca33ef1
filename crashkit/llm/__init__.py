"""Preparing text corpora for language-model training.

Operators over a table of documents: quality scoring, line and near-duplicate
removal, repeated-passage removal, benchmark decontamination, token counts,
sequence packing, token files, sharding and nearest neighbours of embeddings.
Each operator takes DataFrames and column names; ``queries`` applies them to a
folder of tables with production parameters.
"""

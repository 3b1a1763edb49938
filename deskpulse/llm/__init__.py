"""Preparing text corpora for language-model training: tokenizing, filtering,
de-duplicating and scoring whole documents as Spark jobs."""

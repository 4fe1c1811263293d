"""Preparing text and embedding corpora for language-model training: each module is one operator."""

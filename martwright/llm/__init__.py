"""Operators that prepare text for language-model training.

Each module holds one operator: fingerprints, main-text extraction, near and
passage duplicates, token stores, SentencePiece coding, private-data
surrogates, benchmark decontamination, chat formatting and a quality
classifier. ``queries`` applies them to the tables of a folder.
"""

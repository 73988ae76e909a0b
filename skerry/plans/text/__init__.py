"""Vocabularies, training windows and text models for a corpus of plays."""

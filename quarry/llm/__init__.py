"""Operators that prepare a text corpus for language-model training, one
module each, and the jobs that run them over a data folder (``jobs``)."""

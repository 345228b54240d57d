"""Jobs that prepare text for training language models.

Each module holds one operator and the job that applies it to a tables folder:
web archives, vector search, article extraction, personal data, language-model
scores, near-duplicates, benchmark leaks, repeated lines, language
identification and source mixing.  Nothing else in the library imports this
subpackage.
"""

"""Readers and writers: typed tables, text and LIBSVM points."""

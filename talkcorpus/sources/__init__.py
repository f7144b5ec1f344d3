"""Readers and writers: declared-schema tables, text files, archives, audio,
CSV hand-over files and merge-by-key table writes."""

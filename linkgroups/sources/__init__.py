"""Readers and writers: edge and label text files, stored rounds, working storage."""

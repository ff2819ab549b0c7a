"""Operators that prepare text, chats, vectors and web archives as training data.

Each module holds one operator with its own interface, and the job that
applies it to a folder of Parquet tables.
"""

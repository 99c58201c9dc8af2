"""Chunking, encoding and similarity search over documents."""

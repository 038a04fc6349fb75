"""Readers and writers for histories, uploads, exports, stored tables and saved models."""

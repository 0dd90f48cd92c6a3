"""Readers and writers: the raw tables, landed files, snapshots, the
box-office CSV text, and the write side of every layer."""

"""Readers and writers: typed source tables, CSV exchange files and committed table versions."""

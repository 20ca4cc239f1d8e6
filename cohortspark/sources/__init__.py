"""Readers and writers for the study's inputs and outputs."""

"""Analyses as compositions of DataFrame operators."""

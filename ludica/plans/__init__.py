"""Pipelines and queries composed from sources, functions and operators."""

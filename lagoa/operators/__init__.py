"""Reusable DataFrame -> DataFrame operators; they chain with ``DataFrame.transform``."""

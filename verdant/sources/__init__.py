"""Reading raw collections and writing or reading stored tables."""

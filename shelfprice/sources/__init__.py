"""Readers and writers: the product table, snapshot files, the run log and the category list."""

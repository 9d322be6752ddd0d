"""Inputs: table readers with first-copy views, landing CSV lines and files,
category-list documents, and distributed tick generation."""

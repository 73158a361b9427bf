"""Readers for the campaign tables, the facet catalog and scorer replies."""

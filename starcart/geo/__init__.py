"""Geospatial jobs: zip prefix centres, city spellings, distances and delivery zones."""

"""Spatial extracts of OpenStreetMap-shaped tables on Spark.

The package selects the nodes inside a bounding box, follows way and relation
references, assembles each entity with its tags, ordered children and public
author, and renders the result as OSM XML. Every operator is a DataFrame
transformation; only sinks trigger Spark actions.
"""

from mapextract.functions.geo import BBox, SAMPLE_BOX
from mapextract.sources.tables import MapTables, scan_tables

__all__ = ["BBox", "SAMPLE_BOX", "MapTables", "scan_tables"]

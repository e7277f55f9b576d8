"""Spark-native analytics for RDF graphs that annotate video.

Ingest N-Triples lines, derive names from raw terms, profile shots, objects,
activities and events, build feature matrices, mine ontology axiom candidates
per event and export OWL/XML assertions, as DataFrame transformations.
"""

__version__ = "0.1.0"

"""The words and IRIs that the analyses look for in triples.

Every filter on a predicate or object is a case-sensitive substring test, so
the values below are fragments, not whole terms, unless noted otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Vocabulary:
    """Predicate fragments, class terms and naming patterns of an annotation graph."""

    # Full IRIs of the two RDF predicates the analyses rely on.
    rdf_type: str = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
    rdfs_label: str = "http://www.w3.org/2000/01/rdf-schema#label"
    # Looser fragment used by the shot count and the class list.
    type_fragment: str = "#type"
    # Whole terms (delimiters kept) of the Shot and Event classes.
    shot_class: str = "<http://media.example.org/vid#Shot>"
    event_class: str = "<http://media.example.org/vid#Event>"
    # Predicate fragments of the annotation ontology.
    visual: str = "hasVisual"
    aural: str = "hasAural"
    what_object: str = "hasWhatObject"
    what_behavior: str = "hasWhatBehavior"
    activity: str = "hasActivity"

    # Naming rules (Java regular expressions), applied to whole terms.
    # video id: the first digit run of the subject.
    video_id_pattern: str = r"([0-9]+)"
    # local name: from the first ASCII capital to the last '>'.
    local_pattern: str = r"(?s)([A-Z].*)>"
    # instance: what lies between the first '_' and the last '>'.
    instance_pattern: str = r"(?s)_(.*)>"
    # object name: the first word run ending in a lower-case letter.
    object_name_pattern: str = r"(\w+[a-z]+)"
    # bag name: the same, but only after an underscore.
    bag_name_pattern: str = r"_(\w+[a-z]+)"
    # property: the word after 'ontology/' in a predicate.
    property_pattern: str = r"ontology/([a-zA-Z]+)"


DEFAULT = Vocabulary()

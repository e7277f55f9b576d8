"""OWL/XML export: class assertions, object property assertions and declarations.

Each function returns a DataFrame with a 'fragment' column, one XML fragment
per record (no root element), ready for a text folder. Attribute values are
XML-escaped. None of them filters by predicate: the caller passes the rows to
export, usually the perceived rows of one event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.functions import terms
from reelgraph.vocabulary import DEFAULT, Vocabulary

IND = " " * 8
END = " " * 4


def _iri(x: Column) -> Column:
    return terms.xml_escape(x)


def class_assertion(class_name: Column, individual: Column) -> Column:
    return F.concat(
        F.lit(f'<ClassAssertion>\n{IND}<Class IRI="#'), _iri(class_name),
        F.lit(f'"/>\n{IND}<NamedIndividual IRI="#'), _iri(individual),
        F.lit(f'"/>\n{END}</ClassAssertion>'),
    )


def property_assertion(prop: Column, subject: Column, individual: Column) -> Column:
    return F.concat(
        F.lit(f'<ObjectPropertyAssertion>\n{IND}<ObjectProperty IRI="#'), _iri(prop),
        F.lit(f'"/>\n{IND}<NamedIndividual IRI="#'), _iri(subject),
        F.lit(f'"/>\n{IND}<NamedIndividual IRI="#'), _iri(individual),
        F.lit(f'"/>\n{END}</ObjectPropertyAssertion>'),
    )


def declaration(individual: Column) -> Column:
    return F.concat(
        F.lit(f'<Declaration>\n{IND}<NamedIndividual IRI="#'), _iri(individual),
        F.lit(f'"/>\n{END}</Declaration>'),
    )


def owl_terms(rows: DataFrame, by: tuple[str, ...] = (), vocab: Vocabulary = DEFAULT) -> DataFrame:
    """(*by, property, subject, instance): the names every fragment kind is built from.

    Derived in one projection, so a job that writes several kinds from the
    same rows can compute (and keep) them once.
    """
    return rows.select(
        *by,
        terms.property_name("p", vocab).alias("property"),
        F.lower(terms.local_name("s", vocab)).alias("subject"),
        terms.instance("o", vocab).alias("instance"),
    )


def class_fragments(named: DataFrame, by: tuple[str, ...] = (), vocab: Vocabulary = DEFAULT) -> DataFrame:
    """(*by, instance, fragment) from ``owl_terms`` rows: one class assertion per distinct instance."""
    inst = named.select(*by, "instance").distinct()
    cls = terms.class_name(terms.object_name("instance", vocab))
    return inst.select(*by, "instance", class_assertion(cls, F.col("instance")).alias("fragment"))


def property_fragments(named: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(*by, fragment) from ``owl_terms`` rows: one property assertion per row with a property and a subject."""
    return named.filter(F.col("property").isNotNull() & F.col("subject").isNotNull()).select(
        *by, property_assertion(F.col("property"), F.col("subject"), F.col("instance")).alias("fragment")
    )


def declaration_fragments(named: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(*by, fragment) from ``owl_terms`` rows: one declaration per row with a subject."""
    return named.filter(F.col("subject").isNotNull()).select(*by, declaration(F.col("subject")).alias("fragment"))


def class_assertions(rows: DataFrame, by: tuple[str, ...] = (), vocab: Vocabulary = DEFAULT) -> DataFrame:
    """(*by, instance, fragment): one class assertion per distinct instance.

    The video prefix is gone from instances, so equal instances of two videos
    are one individual.
    """
    inst = rows.select(*by, terms.instance("o", vocab).alias("instance"))
    return class_fragments(inst, by, vocab)


def property_assertions(rows: DataFrame, by: tuple[str, ...] = (), vocab: Vocabulary = DEFAULT) -> DataFrame:
    """(*by, fragment): one object property assertion per row, not deduplicated."""
    return property_fragments(owl_terms(rows, by, vocab), by)


def declarations(rows: DataFrame, by: tuple[str, ...] = (), vocab: Vocabulary = DEFAULT) -> DataFrame:
    """(*by, fragment): one individual declaration per row for its lower-cased local subject."""
    subject = F.lower(terms.local_name("s", vocab))
    return declaration_fragments(rows.select(*by, subject.alias("subject")), by)

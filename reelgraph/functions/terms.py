"""Column expressions that derive names from raw RDF terms.

All of them are built from Spark's own string functions, so they stay inside
whole-stage code generation (the escape decoder uses higher-order functions,
which Spark interprets, but only on values that hold an escape). Undefined
values are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelgraph.vocabulary import DEFAULT, Vocabulary

ColumnOrName = Column | str

# Tokens of an escaped text: an escaped UTF-16 surrogate pair, an escaped
# non-surrogate code unit, a run without backslashes, or a lone backslash.
# Lone surrogates and malformed escapes fall to the last two and stay as text.
_ESCAPE_TOKENS = (
    r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
    r"|\\u(?![dD][89a-fA-F])[0-9a-fA-F]{4}"
    r"|[^\\]+"
    r"|\\"
)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _extract(c: ColumnOrName, pattern: str) -> Column:
    """Group 1 of the first match, NULL when nothing matches."""
    return F.nullif(F.regexp_extract(_col(c), pattern, 1), F.lit(""))


def video_id(s: ColumnOrName, vocab: Vocabulary = DEFAULT) -> Column:
    """First digit run of the whole subject as INT; NULL if none or beyond INT."""
    return _extract(s, vocab.video_id_pattern).try_cast("int")


def local_name(x: ColumnOrName, vocab: Vocabulary = DEFAULT) -> Column:
    """From the first ASCII capital to the last '>' (exclusive); NULL if none."""
    return _extract(x, vocab.local_pattern)


def video_of(shot: ColumnOrName) -> Column:
    """A shot's local name up to its first '_' (all of it if there is none)."""
    return F.substring_index(_col(shot), "_", 1)


def indexed_name(o: ColumnOrName, vocab: Vocabulary = DEFAULT) -> Column:
    """Text between the first '_' and the last '>' of an object; NULL if none."""
    return _extract(o, vocab.instance_pattern)


def instance(o: ColumnOrName, vocab: Vocabulary = DEFAULT) -> Column:
    """Text between the first '_' and the last '>' of an object, else the object."""
    return F.coalesce(indexed_name(o, vocab), _col(o))


def object_name(inst: ColumnOrName, vocab: Vocabulary = DEFAULT) -> Column:
    """First word run ending in a lower-case letter, else the instance itself."""
    return F.coalesce(_extract(inst, vocab.object_name_pattern), _col(inst))


def object_name_of(o: ColumnOrName, vocab: Vocabulary = DEFAULT) -> Column:
    """The object name of a raw object term (instance, then index stripped)."""
    return object_name(instance(o, vocab), vocab)


def bag_name(local_o: ColumnOrName, vocab: Vocabulary = DEFAULT) -> Column:
    """Object name after the video prefix of a local name, else the local name."""
    return F.coalesce(_extract(local_o, vocab.bag_name_pattern), _col(local_o))


def property_name(p: ColumnOrName, vocab: Vocabulary = DEFAULT) -> Column:
    """The word after 'ontology/' in a predicate; NULL if there is none."""
    return _extract(p, vocab.property_pattern)


def unescape(x: ColumnOrName) -> Column:
    """Replace each \\uXXXX escape by its UTF-16 code unit; a pair forms one character.

    Malformed escapes (``\\u41``) and lone surrogates stay as written. Values
    without ``\\u`` skip the tokenising path entirely.
    """
    c = _col(x)
    tokens = F.regexp_extract_all(c, F.lit(_ESCAPE_TOKENS), 0)
    decoded = F.transform(
        tokens,
        lambda t: F.when(
            t.startswith("\\") & (F.length(t) > 1),
            F.decode(F.unhex(F.regexp_replace(t, r"\\u", "")), "UTF-16BE"),
        ).otherwise(t),
    )
    return F.when(F.instr(c, "\\u") > 0, F.array_join(decoded, "")).otherwise(c)


def activity_name(o: ColumnOrName, vocab: Vocabulary = DEFAULT) -> Column:
    """Decoded local name of an activity term."""
    return unescape(local_name(o, vocab))


def _capitalize(x: Column) -> Column:
    return F.concat(F.upper(F.substring(x, 1, 1)), F.substring(x, 2, 2147483647))


def class_name(name: ColumnOrName) -> Column:
    """Class name of an object name: pieces split at '_' capitalised and joined.

    Trailing empty pieces are dropped; a name of a single piece is capitalised
    as a whole, so ``TV_`` keeps its underscore while ``golf_ball`` becomes
    ``GolfBall``.
    """
    c = _col(name)
    pieces = F.split(F.regexp_replace(c, "_+$", ""), "_")
    joined = F.array_join(F.transform(pieces, _capitalize), "")
    return F.when(F.size(pieces) > 1, joined).otherwise(_capitalize(c))


def contains_any(c: ColumnOrName, fragments: list[str]) -> Column:
    """True when the column contains any of the fragments (case-sensitive)."""
    cond = F.lit(False)
    for frag in fragments:
        cond = cond | _col(c).contains(frag)
    return cond


def xml_escape(x: ColumnOrName) -> Column:
    """Escape &, <, > and " as XML entities, ampersands first."""
    c = _col(x)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c

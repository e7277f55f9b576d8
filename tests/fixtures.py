"""Small hand-made graphs with answers worked out by hand.

The statements are made up for the tests; the namespace is example.org.
"""

from __future__ import annotations

from reelgraph.vocabulary import Vocabulary

M = "<http://example.org/media#{}>"
O = "<http://example.org/ontology/{}>"
TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
LABEL = "<http://www.w3.org/2000/01/rdf-schema#label>"

TINY_VOCAB = Vocabulary(shot_class=M.format("Shot"), event_class=M.format("Event"))

_TINY = r"""
m:GolfEvent type m:Event
m:HikingEvent type m:Event
m:Video1 type m:GolfEvent
m:Video100 type m:GolfEvent
m:Video101 type m:HikingEvent
m:Video1_Shot1 type m:Shot
m:Video1_Shot2 type m:Shot
m:Video100_Shot1 type m:Shot
m:Video101_Shot1 type m:Shot
m:Video250_Shot1 type m:Shot
m:Video250_Shot1 type m:Shot
m:Video1_Shot1 o:hasVisual m:Video1_person1
m:Video1_Shot1 o:hasVisual m:Video1_person2
m:Video1_Shot1 o:hasVisual m:Video1_golf_ball1
m:Video1_Shot1 o:hasAural m:Video1_person1
m:Video1_Shot1 o:hasAural m:Video1_wind1
m:Video100_Shot1 o:hasVisual m:Video100_person1
m:Video100_Shot1 o:hasVisual m:Video100_golf_ball1
m:Video100_Shot1 o:hasVisual m:Video100_golf_ball2
m:Video100_Shot1 o:hasVisual m:Video100_tree1
m:Video101_Shot1 o:hasVisual m:Video101_tree1
m:Video101_Shot1 o:hasVisual m:Video101_tree2
m:Video101_Shot1 o:hasAural m:Video101_bird1
m:Video250_Shot1 o:hasVisual m:Video250_TV1
m:Video1_Shot1 o:hasActivity m:Activity_\uC2A4\uC719
m:Video1_Shot2 o:hasActivity m:Activity_\uC2A4\uC719
m:Video100_Shot1 o:hasActivity m:Activity_\uC2A4\uC719
m:Video1_Shot2 o:hasActivity m:Activity_rest
m:Video101_Shot1 o:hasActivity m:Activity_walk
m:Video1_Shot1 o:hasWhatBehavior m:Video1_hit1
m:Video1_Shot1 o:hasWhatObject m:Video1_golf_ball1
m:Video1_hit1 label "hit"
m:Video1_golf_ball1 label "golf ball"@en
m:Video100_golf_ball1 label "golf ball"
m:Video1_person1 type m:Person
m:Video1_person2 type m:Person
m:Video1_golf_ball1 type m:Ball
"""


def _term(tok: str) -> str:
    if tok.startswith("m:"):
        return M.format(tok[2:])
    if tok.startswith("o:"):
        return O.format(tok[2:])
    return {"type": TYPE, "label": LABEL}.get(tok, tok)


def tiny_lines() -> list[str]:
    """The tiny graph as N-Triples lines."""
    out = []
    for line in _TINY.strip().splitlines():
        s, p, o = line.split(" ", 2)
        obj = o if o.startswith('"') else _term(o)
        out.append(f"{_term(s)} {_term(p)} {obj} .")
    return out


RANGES = [("Golf", 1, 100), ("Hiking", 101, 128), ("Graduate", 129, 226),
          ("Bicycle", 270, 369), ("Birthday", 370, 454), ("Toddle", 455, 554)]

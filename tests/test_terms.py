"""Naming rules on single terms, including the odd shapes they must survive."""

import pytest
from pyspark.sql import functions as F

from reelgraph.functions import terms

M = "<http://example.org/media#{}>"


def one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "x string")
    return df.select(expr(F.col("x")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "term,expected",
    [
        (M.format("Video007_Shot3"), 7),
        ("<http://w3.org/Video7>", 3),
        (M.format("Shot"), None),
        (M.format("Video" + "9" * 25), None),
        (M.format("Video2147483648_Shot1"), None),
        (M.format("Video2147483647_Shot1"), 2147483647),
        ("ERROR", None),
    ],
)
def test_video_id(spark, term, expected):
    assert one(spark, terms.video_id, term) == expected


@pytest.mark.parametrize(
    "term,expected",
    [
        (M.format("Video1_Shot1"), "Video1_Shot1"),
        ("<http://example.org/ontology/hasVisual>", "Visual"),
        (M.format("person"), None),
        (M.format(r"\uC2A4\uC719"), r"C2A4\uC719"),
        ('"golf ball"', None),
        ("_:p0b123", None),
    ],
)
def test_local_name(spark, term, expected):
    assert one(spark, terms.local_name, term) == expected


@pytest.mark.parametrize(
    "term,inst,name",
    [
        (M.format("Video1_golf_ball12"), "golf_ball12", "golf_ball"),
        (M.format("Video1_TV1"), "TV1", "TV1"),
        (M.format("Video1_smartTV1"), "smartTV1", "smart"),
        (M.format("Video1_t-shirt1"), "t-shirt1", "shirt"),
        (M.format("Shot"), M.format("Shot"), "http"),
        ('"golf ball"', '"golf ball"', "golf"),
        ("_:p0b123", "_:p0b123", "p0b"),
    ],
)
def test_instance_and_object_name(spark, term, inst, name):
    assert one(spark, terms.instance, term) == inst
    assert one(spark, terms.object_name_of, term) == name


def test_bag_name(spark):
    assert one(spark, lambda c: terms.bag_name(terms.local_name(c)), M.format("Video1_golf_ball12")) == "golf_ball"
    assert one(spark, lambda c: terms.bag_name(terms.local_name(c)), M.format("Video1_TV1")) == "Video1_TV1"


def test_property(spark):
    assert one(spark, terms.property_name, "<http://example.org/ontology/hasVisual>") == "hasVisual"
    assert one(spark, terms.property_name, "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>") is None


@pytest.mark.parametrize(
    "name,expected",
    [("golf_ball", "GolfBall"), ("TV1", "TV1"), ("t-shirt", "T-shirt"), ("TV_", "TV_"), ("a__b", "AB"),
     ("_a", "A"), ("", ""), ("__", "__")],
)
def test_class_name(spark, name, expected):
    assert one(spark, terms.class_name, name) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        (r"a\uC2A4b", "a\uc2a4b"),
        (r"a\uc2a4b", "a\uc2a4b"),
        (r"\uD83D\uDE00", "\U0001f600"),
        (r"x\u41", r"x\u41"),
        (r"\uD83Dx", r"\uD83Dx"),
        (r"\uDE00\uD83D", r"\uDE00\uD83D"),
        (r"\uD83D\uD83D\uDE00", "\\uD83D\U0001f600"),
        ("plain", "plain"),
        ("스윙", "스윙"),
        ("back\\slash", "back\\slash"),
    ],
)
def test_unescape(spark, text, expected):
    assert one(spark, terms.unescape, text) == expected


def test_xml_escape(spark):
    assert one(spark, terms.xml_escape, 'a&b<c>"d') == "a&amp;b&lt;c&gt;&quot;d"

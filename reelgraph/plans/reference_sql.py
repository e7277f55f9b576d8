r"""Reference SQL (DuckDB dialect) for the jobs, as an independent statement of their results.

Each constant is one query over the tables registered as views under their
own names (media_triples, annotation_lines, event_ranges, ...). The tests run
them in DuckDB and compare with the Spark jobs. They restate the naming rules
in SQL rather than share code with the jobs, so a mistake in one is caught by
the other. DuckDB's regular expressions have no look-around, so the escape
decoder and the escape check are restated without it.
"""

from __future__ import annotations

from reelgraph.functions.stats import existential_lower_bound
from reelgraph.operators.mining import DEFAULT_ALPHA, SWEEP_ALPHAS

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
RDFS_LABEL = "http://www.w3.org/2000/01/rdf-schema#label"
SHOT_CLASS = "<http://media.example.org/vid#Shot>"
EVENT_CLASS = "<http://media.example.org/vid#Event>"


def video_id(s: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({s}, '([0-9]+)', 1), '') AS INTEGER)"


def local(x: str) -> str:
    return f"NULLIF(regexp_extract({x}, '([A-Z][\\s\\S]*)>', 1), '')"


def instance(o: str) -> str:
    return f"COALESCE(NULLIF(regexp_extract({o}, '_([\\s\\S]*)>', 1), ''), {o})"


def object_name(inst: str) -> str:
    return f"COALESCE(NULLIF(regexp_extract({inst}, '(\\w+[a-z]+)', 1), ''), {inst})"


def object_name_of(o: str) -> str:
    return object_name(instance(o))


def prop(p: str) -> str:
    return f"NULLIF(regexp_extract({p}, 'ontology/([a-zA-Z]+)', 1), '')"


def _hex(t: str, start: int) -> str:
    return f"CAST('0x' || substr({t}, {start}, 4) AS INTEGER)"


def unescape(x: str) -> str:
    """Tokens: escaped pair | escaped unit | plain run | backslash; lone surrogates stay as text."""
    tokens = (
        f"regexp_extract_all({x}, '\\\\u[dD][89abAB][0-9a-fA-F]{{2}}\\\\u[dD][c-fC-F][0-9a-fA-F]{{2}}"
        f"|\\\\u[0-9a-fA-F]{{4}}|[^\\\\]+|\\\\', 0)"
    )
    pair = f"chr(65536 + ({_hex('t', 3)} - 55296) * 1024 + ({_hex('t', 9)} - 56320))"
    unit = f"chr({_hex('t', 3)})"
    decode = (
        f"CASE WHEN length(t) = 12 THEN {pair} "
        f"WHEN length(t) = 6 AND substr(t, 1, 2) = '\\u' AND NOT ({_hex('t', 3)} BETWEEN 55296 AND 57343) "
        f"THEN {unit} ELSE t END"
    )
    return (
        f"CASE WHEN strpos({x}, '\\u') > 0 THEN array_to_string(list_transform({tokens}, lambda t: {decode}), '') "
        f"ELSE {x} END"
    )


def activity(o: str) -> str:
    return unescape(local(o))


def class_name(n: str) -> str:
    pieces = f"string_split(regexp_replace({n}, '_+$', ''), '_')"
    cap = "upper(substr(q, 1, 1)) || substr(q, 2)"
    return (
        f"CASE WHEN len({pieces}) > 1 THEN array_to_string(list_transform({pieces}, lambda q: {cap}), '') "
        f"ELSE upper(substr({n}, 1, 1)) || substr({n}, 2) END"
    )


def xml_escape(x: str) -> str:
    return f"replace(replace(replace(replace({x}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '\"', '&quot;')"


def _perceived(src: str = "media_triples") -> str:
    return (
        f"(SELECT s, p, o FROM {src} WHERE contains(p, 'hasVisual') "
        f"UNION ALL SELECT s, p, o FROM {src} WHERE contains(p, 'hasAural'))"
    )


def _objects(src: str = "media_triples") -> str:
    return (
        f"(SELECT s, p, o FROM {src} WHERE contains(p, 'hasAural') OR contains(p, 'hasVisual') "
        f"OR contains(p, 'hasWhatObject'))"
    )


def _tag(rows: str) -> str:
    return (
        f"(SELECT t.s, t.p, t.o, t.video_id, r.event FROM (SELECT *, {video_id('s')} AS video_id FROM {rows}) t "
        f"JOIN event_ranges r ON t.video_id BETWEEN r.lo AND r.hi)"
    )


PARSED_LINES = (
    "(SELECT line_id, source, line_no, landed_at, "
    "CASE WHEN len(tk) >= 3 THEN tk[1] ELSE 'ERROR' END AS s, "
    "CASE WHEN len(tk) >= 3 THEN tk[2] ELSE 'ERROR' END AS p, "
    "CASE WHEN len(tk) >= 3 THEN tk[3] ELSE 'ERROR' END AS o "
    "FROM (SELECT *, regexp_extract_all(value, '<\\S*>|_:\\S*|\".*\"', 0) AS tk FROM annotation_lines))"
)
FILE_TRIPLES = f"(SELECT s, p, o FROM {PARSED_LINES})"


def _frequencies(src: str = "media_triples", named: bool = False) -> str:
    """Mentions per event and object name; named leaves out subjects without a local name."""
    kept = f"{local('s')} IS NOT NULL" if named else "true"
    return (
        f"(SELECT event, {object_name_of('o')} AS object_name, count(*) AS count FROM {_tag(_perceived(src))} "
        f"WHERE {kept} GROUP BY ALL)"
    )


def _moments(freqs: str) -> str:
    """Exact d = n*c - S and V = n*Q - S^2 per name, in HUGEINT."""
    return (
        "(SELECT event, object_name, count, "
        "CAST(n AS HUGEINT) * count - s AS d, CAST(n AS HUGEINT) * q - CAST(s AS HUGEINT) * s AS v FROM ("
        "SELECT event, object_name, count, count(*) OVER w AS n, sum(count) OVER w AS s, "
        f"sum(CAST(count AS HUGEINT) * count) OVER w AS q FROM {freqs} WINDOW w AS (PARTITION BY event)))"
    )


def _axiom(bound: str) -> str:
    return (
        "CASE WHEN v <= 0 THEN NULL WHEN d > 0 AND d * d >= v THEN 'closure' "
        f"WHEN CAST(d AS DOUBLE) / sqrt(CAST(v AS DOUBLE)) > {bound} THEN 'existential' ELSE 'universal' END"
    )


def _bound(alpha: float) -> str:
    b = existential_lower_bound(alpha)
    return "'-Infinity'::DOUBLE" if b == float("-inf") else repr(b)


def _classified(src: str = "media_triples", alpha: float = DEFAULT_ALPHA, named: bool = False) -> str:
    moments = _moments(_frequencies(src, named))
    return f"(SELECT event, object_name, count, {_axiom(_bound(alpha))} AS axiom FROM {moments})"


def _describe(src: str = "media_triples") -> str:
    return (
        f"SELECT event, axiom, list_sort(list(object_name)) AS objects FROM {_classified(src)} "
        "WHERE axiom IS NOT NULL GROUP BY ALL"
    )


def normal_cdf(z: str) -> str:
    """Marsaglia's series: Phi(z) = 1/2 + phi(z) * sum z^(2k+1) / (2k+1)!!, z clamped to [-8, 8]."""
    zc = f"greatest(-8.0, least(8.0, {z}))"
    term = (
        f"sign({zc}) * exp((2 * k + 1) * ln(abs({zc})) - (lgamma(2 * k + 2) - k * ln(2.0) - lgamma(k + 1)))"
    )
    series = f"(SELECT sum({term}) FROM range(0, 150) AS g(k))"
    return (
        f"CASE WHEN {z} IS NULL THEN NULL WHEN {z} = 0 THEN 0.5 "
        f"ELSE 0.5 + exp(-0.5 * {zc} * {zc}) / sqrt(2 * pi()) * {series} END"
    )


def _activity_profile(src: str, by_event: bool) -> str:
    ev = "event, " if by_event else ""
    rows = _tag(src) if by_event else f"(SELECT * FROM {src})"
    objs = (
        f"(SELECT {ev}s, {object_name_of('o')} AS name, count(*) AS n FROM {rows} "
        "WHERE contains(p, 'hasAural') OR contains(p, 'hasVisual') OR contains(p, 'hasWhatObject') GROUP BY ALL)"
    )
    acts = f"(SELECT {ev}s, o AS activity_term, count(*) AS m FROM {rows} WHERE contains(p, 'hasActivity') GROUP BY ALL)"
    join_on = "a.event = b.event AND a.s = b.s" if by_event else "a.s = b.s"
    aev = "a.event AS event, " if by_event else ""
    per_name = (
        f"(SELECT {aev}activity_term, name, sum(n * m) AS count FROM {acts} a JOIN {objs} b ON {join_on} GROUP BY ALL)"
    )
    hist = (
        f"(SELECT {ev}activity_term, {activity('activity_term')} AS activity, sum(count) AS object_total, "
        "list(struct_pack(name := name, count := count) ORDER BY count DESC, name) AS counts "
        f"FROM {per_name} GROUP BY ALL)"
    )
    shots = (
        f"(SELECT {ev}{activity('o')} AS activity, count(*) AS shot_count FROM {rows} "
        f"WHERE contains(p, 'hasActivity') AND {activity('o')} IS NOT NULL GROUP BY ALL)"
    )
    on = "h.event = c.event AND h.activity = c.activity" if by_event else "h.activity = c.activity"
    hev = "h.event, " if by_event else ""
    return (
        f"SELECT {hev}h.activity_term, h.activity, COALESCE(c.shot_count, 0) AS shot_count, h.object_total, h.counts "
        f"FROM {hist} h LEFT JOIN {shots} c ON {on}"
    )


def _activities_by_class(source: str = FILE_TRIPLES) -> str:
    left = (
        f"(SELECT DISTINCT {local('s')} AS video, o AS event_class FROM {source} "
        f"WHERE contains(s, 'Video') AND contains(p, 'type') AND contains(o, 'Event') AND {local('s')} IS NOT NULL)"
    )
    right = (
        f"(SELECT DISTINCT split_part({local('s')}, '_', 1) AS video, {activity('o')} AS activity FROM {source} "
        f"WHERE contains(s, 'Video') AND contains(p, 'hasActivity') AND contains(o, 'Activity') "
        f"AND {local('s')} IS NOT NULL AND {activity('o')} IS NOT NULL)"
    )
    return f"(SELECT l.event_class, r.activity FROM {left} l JOIN {right} r ON l.video = r.video)"


def _activity_object_bags(source: str) -> str:
    return (
        "SELECT a.event, a.activity, list_sort(flatten(list(list_resize([b.bag], b.n * a.m, b.bag)))) AS objects FROM "
        + _activity_pairs(source)
        + " GROUP BY ALL"
    )


def _activity_pairs(source: str) -> str:
    """Counted activity rows (a) beside counted perceived rows (b) of the same shot and event."""
    return (
        f"(SELECT event, {local('s')} AS shot, {activity('o')} AS activity, count(*) AS m FROM {_tag(source)} "
        f"WHERE contains(p, 'hasActivity') AND {local('s')} IS NOT NULL AND {activity('o')} IS NOT NULL GROUP BY ALL) a "
        "JOIN (SELECT event, shot, bag, count(*) AS n FROM (SELECT event, "
        f"{local('s')} AS shot, COALESCE(NULLIF(regexp_extract({local('o')}, '_(\\w+[a-z]+)', 1), ''), {local('o')}) AS bag "
        f"FROM {_tag(_perceived(source))}) WHERE shot IS NOT NULL AND bag IS NOT NULL GROUP BY ALL) b "
        "ON a.event = b.event AND a.shot = b.shot"
    )


def _golf_perceived() -> str:
    golf = f"(SELECT * FROM {_tag(_perceived())} WHERE event = 'Golf')"
    return golf


CLASS_FRAGMENT = (
    "'<ClassAssertion>' || chr(10) || '        <Class IRI=\"#' || {cls} || '\"/>' || chr(10) || "
    "'        <NamedIndividual IRI=\"#' || {ind} || '\"/>' || chr(10) || '    </ClassAssertion>'"
)
PROPERTY_FRAGMENT = (
    "'<ObjectPropertyAssertion>' || chr(10) || '        <ObjectProperty IRI=\"#' || {prop} || '\"/>' || chr(10) || "
    "'        <NamedIndividual IRI=\"#' || {subj} || '\"/>' || chr(10) || "
    "'        <NamedIndividual IRI=\"#' || {ind} || '\"/>' || chr(10) || '    </ObjectPropertyAssertion>'"
)
DECLARATION_FRAGMENT = (
    "'<Declaration>' || chr(10) || '        <NamedIndividual IRI=\"#' || {ind} || '\"/>' || chr(10) || "
    "'    </Declaration>'"
)


def _class_fragments(rows: str, ev: str = "") -> str:
    inst = instance("o")
    cls = class_name(object_name("i"))
    return (
        f"SELECT {ev}i AS instance, "
        + CLASS_FRAGMENT.format(cls=xml_escape(cls), ind=xml_escape("i"))
        + f" AS fragment FROM (SELECT DISTINCT {ev}{inst} AS i FROM {rows})"
    )


def _property_fragments(rows: str, ev: str = "") -> str:
    return (
        f"SELECT {ev}"
        + PROPERTY_FRAGMENT.format(prop=xml_escape(prop("p")), subj=xml_escape(f"lower({local('s')})"),
                                   ind=xml_escape(instance("o")))
        + f" AS fragment FROM {rows} WHERE {prop('p')} IS NOT NULL AND {local('s')} IS NOT NULL"
    )


def _declaration_fragments(rows: str, ev: str = "") -> str:
    return (
        f"SELECT {ev}" + DECLARATION_FRAGMENT.format(ind=xml_escape(f"lower({local('s')})"))
        + f" AS fragment FROM {rows} WHERE {local('s')} IS NOT NULL"
    )


BAD_ESCAPE = (
    "contains(p, 'hasActivity') AND ("
    "contains(regexp_replace(regexp_replace(o, '\\\\u[dD][89abAB][0-9a-fA-F]{2}\\\\u[dD][c-fC-F][0-9a-fA-F]{2}', '', 'g'),"
    " '\\\\u[0-9a-fA-F]{4}', '', 'g'), '\\u') "
    "OR regexp_matches(regexp_replace(o, '\\\\u[dD][89abAB][0-9a-fA-F]{2}\\\\u[dD][c-fC-F][0-9a-fA-F]{2}', '', 'g'),"
    " '\\\\u[dD][89a-fA-F][0-9a-fA-F]{2}'))"
)

NORMALIZE_TERMS_SQL = (
    f"SELECT s, p, o, {video_id('s')} AS video_id, {local('s')} AS shot, "
    f"split_part({local('s')}, '_', 1) AS video, {instance('o')} AS instance, {object_name_of('o')} AS object_name, "
    f"{prop('p')} AS property, {activity('o')} AS activity, {class_name(object_name_of('o'))} AS class_name "
    "FROM media_triples"
)
FILTER_BY_PREDICATE_SQL = "SELECT s, p, o FROM media_triples WHERE contains(p, 'hasAural')"
TYPE_AND_LABEL_TRIPLES_SQL = (
    f"SELECT CASE WHEN contains(p, '{RDF_TYPE}') THEN 'type' ELSE 'label' END AS kind, s, p, o FROM media_triples "
    f"WHERE contains(p, '{RDF_TYPE}') OR contains(p, '{RDFS_LABEL}')"
)
OBJECT_TRIPLES_SQL = f"SELECT * FROM {_objects()}"
FILTER_BY_OBJECT_SQL = "SELECT s, p, o FROM media_triples WHERE contains(o, 'GolfEvent')"
FILTER_BY_VIDEO_RANGE_SQL = (
    f"SELECT * FROM (SELECT s, p, o, {video_id('s')} AS video_id FROM media_triples) WHERE video_id BETWEEN 1 AND 100"
)
PERCEIVED_TRIPLES_SQL = f"SELECT * FROM {_perceived()}"
TAG_EVENTS_SQL = f"SELECT * FROM {_tag('media_triples')}"
DISTINCT_CLASSES_SQL = "SELECT DISTINCT o AS class_term FROM media_triples WHERE contains(p, '#type')"
DISTINCT_OBJECTS_SQL = f"SELECT DISTINCT {object_name_of('o')} AS object_name FROM {_objects()}"
_ACTIVITY_ROWS = (
    f"(SELECT s, {activity('o')} AS activity FROM media_triples WHERE contains(p, 'hasActivity'))"
)
DISTINCT_ACTIVITIES_SQL = f"SELECT DISTINCT activity FROM {_ACTIVITY_ROWS} WHERE activity IS NOT NULL"
SHOTS_BY_ACTIVITY_SQL = (
    f"SELECT activity, list_sort(list(s)) AS shots FROM {_ACTIVITY_ROWS} WHERE activity IS NOT NULL GROUP BY ALL"
)
OBJECT_COUNTS_SQL = (
    f"SELECT {instance('o')} AS instance, count(*) AS count FROM {_perceived()} GROUP BY ALL "
    "ORDER BY count DESC, instance"
)
OBJECT_COUNTS_IN_RANGE_SQL = (
    f"SELECT {object_name_of('o')} AS object_name, count(*) AS count FROM media_triples "
    f"WHERE {video_id('s')} BETWEEN 1 AND 100 GROUP BY ALL ORDER BY count DESC, object_name"
)
OBJECT_NAME_COUNTS_SQL = (
    f"SELECT {object_name_of('o')} AS object_name, count(*) AS count FROM {_perceived()} GROUP BY ALL "
    "ORDER BY count DESC, object_name"
)
ACTIVITY_TRIPLES_SQL = "SELECT s, p, o FROM media_triples WHERE contains(p, 'hasActivity')"
SHOT_OBJECT_COUNTS_SQL = (
    "SELECT shot, list_sort(list(struct_pack(name := name, count := c))) AS counts FROM ("
    f"SELECT {local('s')} AS shot, {object_name_of('o')} AS name, count(*) AS c FROM {_perceived()} "
    f"WHERE {local('s')} IS NOT NULL GROUP BY ALL) GROUP BY ALL"
)
OBJECT_FREQUENCIES_SQL = f"SELECT * FROM {_frequencies(named=True)}"
FREQUENCY_STATS_SQL = (
    "SELECT event, CAST(s AS DOUBLE) / n AS mean, sqrt(CAST(CAST(n AS HUGEINT) * q - CAST(s AS HUGEINT) * s AS DOUBLE)) / n "
    "AS stddev FROM (SELECT event, count(*) AS n, sum(count) AS s, sum(CAST(count AS HUGEINT) * count) AS q "
    f"FROM {_frequencies(named=True)} GROUP BY event)"
)
SCORE_OBJECTS_SQL = (
    "SELECT event, object_name, count, z, " + normal_cdf("z") + " AS cdf_value FROM ("
    "SELECT event, object_name, count, CASE WHEN v > 0 THEN CAST(d AS DOUBLE) / sqrt(CAST(v AS DOUBLE)) END AS z "
    f"FROM {_moments(_frequencies(named=True))})"
)
CLASSIFY_AXIOMS_SQL = f"SELECT * FROM {_classified(named=True)}"
DESCRIBE_EVENTS_SQL = _describe()
AXIOM_ALPHA_SWEEP_SQL = " UNION ALL ".join(
    f"SELECT {float(a)!r}::DOUBLE AS alpha, event, axiom, count(*) AS names FROM ("
    f"SELECT event, {_axiom(_bound(a))} AS axiom FROM {_moments(_frequencies())} WHERE v > 0) GROUP BY ALL"
    for a in SWEEP_ALPHAS
)
_LABEL_ROWS = (
    f"(SELECT s AS entity, o AS label, count(*) AS k FROM media_triples WHERE contains(p, '{RDFS_LABEL}') GROUP BY ALL)"
)
LABEL_COUNTS_SQL = (
    f"SELECT l.label, sum(r.n * l.k) AS count FROM (SELECT o AS entity, count(*) AS n FROM {_objects()} GROUP BY ALL) r "
    f"JOIN {_LABEL_ROWS} l ON r.entity = l.entity GROUP BY ALL ORDER BY count DESC, label"
)
EVENT_LABEL_COUNTS_SQL = (
    "SELECT r.event, l.label, sum(r.n * l.k) AS count FROM "
    f"(SELECT event, o AS entity, count(*) AS n FROM {_tag(_objects())} GROUP BY ALL) r "
    f"JOIN {_LABEL_ROWS} l ON r.entity = l.entity GROUP BY ALL"
)
SHOT_CLASS_COUNTS_SQL = (
    "SELECT shot, list_sort(list(struct_pack(name := name, count := c))) AS counts FROM ("
    f"SELECT {local('t.s')} AS shot, {local('c.o')} AS name, count(*) AS c FROM {_perceived()} t "
    f"JOIN (SELECT s, o FROM media_triples WHERE contains(p, '{RDF_TYPE}')) c ON t.o = c.s "
    f"GROUP BY t.s, c.o) WHERE shot IS NOT NULL AND name IS NOT NULL GROUP BY ALL"
)
SHOT_PHRASES_SQL = (
    f"SELECT {local('s')} AS shot, string_agg(label, '-' ORDER BY kind, target) AS phrase FROM ("
    "SELECT x.s, x.kind, x.target, COALESCE(l.label, x.target) AS label FROM ("
    "SELECT s, CASE WHEN contains(p, 'hasWhatBehavior') THEN 0 ELSE 1 END AS kind, o AS target FROM media_triples "
    "WHERE contains(p, 'hasWhatBehavior') OR contains(p, 'hasWhatObject')) x LEFT JOIN "
    f"(SELECT s, min(o) AS label FROM media_triples WHERE contains(p, '{RDFS_LABEL}') GROUP BY s) l ON x.target = l.s"
    f") WHERE {local('s')} IS NOT NULL GROUP BY s"
)
EVENT_ACTIVITY_PROFILES_SQL = _activity_profile("media_triples", True)
EVENT_TYPE_CLOSURE_SQL = (
    "WITH RECURSIVE e AS (SELECT DISTINCT s, o FROM media_triples WHERE contains(p, '" + RDF_TYPE + "')), "
    "r(s, class_term, depth) AS (SELECT s, o, 1 FROM e UNION SELECT r.s, e.o, r.depth + 1 FROM r JOIN e "
    "ON r.class_term = e.s WHERE r.depth < 64) SELECT s, class_term, CAST(min(depth) AS INTEGER) AS depth FROM r "
    "GROUP BY ALL"
)
DESCRIBE_ACTIVITIES_SQL = (
    f"WITH f AS (SELECT a.event, a.activity, b.bag, sum(a.m * b.n) AS c FROM {_activity_pairs('media_triples')} GROUP BY ALL), "
    "m AS (SELECT *, CAST(n AS HUGEINT) * c - t AS d, CAST(n AS HUGEINT) * q - CAST(t AS HUGEINT) * t AS v FROM "
    "(SELECT *, count(*) OVER w AS n, sum(c) OVER w AS t, sum(CAST(c AS HUGEINT) * c) OVER w AS q FROM f "
    "WINDOW w AS (PARTITION BY event, activity))) "
    f"SELECT event, activity, {_axiom(_bound(DEFAULT_ALPHA))} AS axiom, list_sort(list(bag)) AS objects FROM m "
    "WHERE v > 0 GROUP BY ALL"
)
UNRESOLVED_TERMS_SQL = (
    "SELECT term, mentions, no_label, no_class FROM (SELECT o AS term, count(*) AS mentions, "
    f"o NOT IN (SELECT s FROM media_triples WHERE contains(p, '{RDFS_LABEL}')) AS no_label, "
    "bool_or(NOT contains(p, 'hasWhatBehavior') OR contains(p, 'hasVisual') OR contains(p, 'hasAural') "
    f"OR contains(p, 'hasWhatObject')) AND o NOT IN (SELECT s FROM media_triples WHERE contains(p, '{RDF_TYPE}')) AS no_class "
    "FROM media_triples WHERE contains(p, 'hasVisual') OR contains(p, 'hasAural') OR contains(p, 'hasWhatObject') "
    "OR contains(p, 'hasWhatBehavior') GROUP BY o) WHERE no_label OR no_class ORDER BY mentions DESC, term"
)
AUDIT_DETECTOR_SQL = (
    "WITH d AS (SELECT DISTINCT shot, model, lower(c.name) AS name FROM (SELECT shot, model, unnest(counts) AS c "
    "FROM shot_histograms) WHERE c.count > 0 AND c.name <> ''), "
    f"a AS (SELECT DISTINCT h.shot, h.model, t.name FROM shot_histograms h JOIN (SELECT {local('s')} AS shot, "
    "lower(regexp_replace(regexp_extract(o, '_([\\s\\S]*)>', 1), '[0-9]+$', '')) AS name FROM media_triples "
    "WHERE contains(p, 'hasVisual') OR contains(p, 'hasAural')) t ON h.shot = t.shot WHERE t.name <> ''), "
    "n AS (SELECT model, name, count(*) FILTER (WHERE k = 3) AS b, count(*) FILTER (WHERE k = 1) AS x, "
    "count(*) FILTER (WHERE k = 2) AS y FROM (SELECT shot, model, name, sum(k) AS k FROM "
    "(SELECT *, 1 AS k FROM d UNION ALL SELECT *, 2 FROM a) GROUP BY ALL) GROUP BY ALL) "
    "SELECT model, name AS object_name, b AS both_shots, x AS detected_only_shots, y AS annotated_only_shots, "
    "b / nullif(b + x, 0) AS detection_precision, b / nullif(b + y, 0) AS detection_recall FROM n"
)
TERM_QUALITY_REPORT_SQL = (
    "SELECT rule, failed_rows FROM (SELECT "
    "count(*) FILTER (WHERE s = 'ERROR') AS error_row, "
    f"count(*) FILTER (WHERE {video_id('s')} IS NULL) AS no_video_id, "
    f"count(*) FILTER (WHERE {local('s')} IS NULL) AS no_local_subject, "
    f"count(*) FILTER (WHERE {prop('p')} IS NULL) AS no_property, "
    f"count(*) FILTER (WHERE {BAD_ESCAPE}) AS bad_escape FROM media_triples) "
    "UNPIVOT (failed_rows FOR rule IN (error_row, no_video_id, no_local_subject, no_property, bad_escape))"
)
SHOT_COUNT_SQL = (
    f"SELECT count(*) AS shot_count FROM media_triples WHERE contains(p, '#type') AND contains(o, '{SHOT_CLASS}')"
)
ACTIVITY_COUNT_SQL = f"SELECT count(DISTINCT activity) AS activity_count FROM {_ACTIVITY_ROWS}"
SHOT_COUNT_BY_ACTIVITY_SQL = (
    f"SELECT activity, count(*) AS shot_count FROM {_ACTIVITY_ROWS} WHERE activity IS NOT NULL GROUP BY ALL "
    "ORDER BY shot_count DESC, activity"
)
EXPORT_CLASS_ASSERTIONS_SQL = _class_fragments(_golf_perceived())
EXPORT_PROPERTY_ASSERTIONS_SQL = _property_fragments(_golf_perceived())
EXPORT_DECLARATIONS_SQL = _declaration_fragments(_golf_perceived())
_EVENT_PERCEIVED = _tag(_perceived())
EXPORT_EVENT_OWL_SQL = (
    f"SELECT event, 'class' AS kind, fragment FROM ({_class_fragments(_EVENT_PERCEIVED, 'event, ')}) "
    f"UNION ALL SELECT event, 'property', fragment FROM ({_property_fragments(_EVENT_PERCEIVED, 'event, ')}) "
    f"UNION ALL SELECT event, 'declaration', fragment FROM ({_declaration_fragments(_EVENT_PERCEIVED, 'event, ')})"
)

INGEST_ANNOTATION_LINES_SQL = f"SELECT * FROM {PARSED_LINES}"
COUNT_SHOTS_FROM_FILES_SQL = (
    f"SELECT count(*) AS shot_count FROM {FILE_TRIPLES} WHERE contains(p, '#type') AND contains(o, '{SHOT_CLASS}')"
)
EVENT_ACTIVITIES_FROM_FILES_SQL = (
    f"SELECT event_class, list_sort(list(DISTINCT activity)) AS activities FROM {_activities_by_class()} GROUP BY ALL"
)
EVENT_ACTIVITY_COUNTS_FROM_FILES_SQL = (
    f"SELECT event_class, count(DISTINCT activity) AS activity_count FROM {_activities_by_class()} GROUP BY ALL"
)
LIST_EVENT_SUBJECTS_FROM_FILES_SQL = f"SELECT s FROM {FILE_TRIPLES} WHERE contains(o, '{EVENT_CLASS}')"
EVENT_SUBJECTS_SQL = f"SELECT s FROM media_triples WHERE contains(o, '{EVENT_CLASS}')"
ACTIVITIES_BY_EVENT_SQL = (
    f"SELECT event_class, list_sort(list(DISTINCT activity)) AS activities FROM {_activities_by_class('media_triples')} "
    "GROUP BY ALL"
)
ACTIVITY_COUNT_FROM_FILES_SQL = (
    f"SELECT count(DISTINCT {activity('o')}) AS activity_count FROM {FILE_TRIPLES} WHERE contains(p, 'hasActivity')"
)
EXPORT_ACTIVITY_TRIPLES_SQL = (
    f"SELECT '(' || s || ',' || p || ',' || o || ')' AS line FROM {FILE_TRIPLES} WHERE contains(p, 'hasActivity')"
)
EVENT_ACTIVITY_OBJECT_BAGS_FROM_FILES_SQL = _activity_object_bags(FILE_TRIPLES)
ACTIVITY_OBJECT_BAGS_SQL = _activity_object_bags('media_triples')
DESCRIBE_EVENTS_FROM_FILES_SQL = _describe(FILE_TRIPLES)
ACTIVITY_SHOT_REPORT_SQL = (
    f"SELECT {activity('o')} AS activity, count(*) AS shot_count FROM {FILE_TRIPLES} "
    f"WHERE contains(p, 'hasActivity') AND {activity('o')} IS NOT NULL GROUP BY ALL ORDER BY shot_count DESC, activity"
)
ACTIVITY_OBJECT_REPORT_SQL = _activity_profile(FILE_TRIPLES, False) + " ORDER BY shot_count DESC, activity_term"
REFRESH_TRIPLE_STORE_SQL = (
    "SELECT s, p, o, bool_and(is_new) AS is_new FROM (SELECT s, p, o, false AS is_new FROM media_triples "
    f"UNION ALL SELECT s, p, o, true FROM {FILE_TRIPLES}) WHERE NOT (s = 'ERROR' AND p = 'ERROR' AND o = 'ERROR') GROUP BY ALL"
)
STREAM_INGEST_LINES_SQL = INGEST_ANNOTATION_LINES_SQL
STREAM_EVENT_OBJECT_FREQUENCIES_SQL = f"SELECT * FROM {_frequencies(FILE_TRIPLES)}"
STREAM_ACTIVITY_SHOT_COUNTS_SQL = (
    f"SELECT {activity('o')} AS activity, count(*) AS shot_count FROM {FILE_TRIPLES} "
    f"WHERE contains(p, 'hasActivity') AND {activity('o')} IS NOT NULL GROUP BY ALL"
)
STREAM_LANDING_HEALTH_SQL = (
    "SELECT date_trunc('hour', landed_at) AS hour, source, count(*) AS lines, "
    f"count(*) FILTER (s = 'ERROR' AND p = 'ERROR' AND o = 'ERROR') AS errors FROM {PARSED_LINES} GROUP BY ALL"
)
STREAM_DESCRIBE_EVENTS_SQL = DESCRIBE_EVENTS_FROM_FILES_SQL
DESCRIBE_EVENTS_UPSERT_SQL = DESCRIBE_EVENTS_FROM_FILES_SQL


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every job whose result SQL can state exactly."""
    return {
        name[: -len("_SQL")].lower(): sql
        for name, sql in globals().items()
        if name.endswith("_SQL") and isinstance(sql, str)
    }

"""Parse and serialize 2D well-known text (WKT) using only built-in string functions."""

from hectagrid.functions.common import Sql, let
from hectagrid.functions.geometry import (
    LINE,
    POINT,
    POLYGON,
    Box,
    dimension,
    make_geometry,
    rings,
    vertex,
    vertices,
)

_WHITESPACE = " \t\n\v\f\r"


def _list_pattern(item: str) -> str:
    """Build a regex for a parenthesized list. It is possessive, so long lists use no extra stack."""
    return rf"\({item}(?:,{item})*+\)"


_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_PAIR = f"{_NUMBER} {_NUMBER}"
_BODY_PATTERNS = {
    "Point": rf"\({_PAIR}\)",
    "MultiPoint": _list_pattern(rf"(?:{_PAIR}|\({_PAIR}\))"),
    "LineString": _list_pattern(_PAIR),
    "MultiLineString": _list_pattern(_list_pattern(_PAIR)),
    "Polygon": _list_pattern(_list_pattern(_PAIR)),
    "MultiPolygon": _list_pattern(_list_pattern(_list_pattern(_PAIR))),
}


def trim_to_null(text: Sql) -> Sql:
    """Trim surrounding ASCII whitespace, returning null if the result is empty."""
    return f"nullif(btrim({text}, '{_WHITESPACE}'), '')"


def _is_finite(number: Sql) -> Sql:
    return f"abs({number}) < double('Infinity')"


def parse_number(text: Sql) -> Sql:
    """Parse a finite number with optional sign, decimal point and exponent; null if invalid."""
    number = f"try_cast({text} AS double)"
    return (
        rf"if({text} RLIKE r'\A{_NUMBER}\z' AND {_is_finite(number)}, {number}, NULL)"
    )


def parse_wkt(text: Sql, srid: int) -> Sql:
    """Parse exactly one WKT Point, LineString, Polygon or Multi variant; null for anything else.

    Case and extra whitespace are ignored. Lines need at least two vertices; rings need at least
    four and must be closed.
    """
    single_spaced = rf"regexp_replace({trim_to_null(text)}, r'\s++', ' ')"
    normalized = f"regexp_replace({single_spaced}, ' ?([(),]) ?', '$1')"
    kind_cases = " ".join(
        rf"WHEN compact RLIKE r'(?i)\A{kind}{body}\z' THEN '{kind}'"
        for kind, body in _BODY_PATTERNS.items()
    )
    geom = make_geometry("matched", srid, _parse_components("compact", "matched"))
    validated = let("shape", geom, f"if({_is_well_formed('shape')}, shape, NULL)")
    parsed = let(
        "matched", f"CASE {kind_cases} END", f"if(matched IS NULL, NULL, {validated})"
    )
    return let("compact", normalized, parsed)


def _parse_components(normalized: Sql, kind: Sql) -> Sql:
    """Split syntactically valid WKT after delimiting components with ``|`` and rings with ``;``."""
    body = f"substr({normalized}, length({kind}) + 1)"
    delimited = f"""CASE WHEN endswith({kind}, 'Point') THEN replace({body}, ',', '|')
                      WHEN endswith({kind}, 'LineString') THEN replace({body}, '),(', '|')
                      ELSE replace(replace({body}, ')),((', '|'), '),(', ';') END"""
    point = vertex(
        *(f"double(substring_index(pair, ' ', {index}))" for index in (1, -1))
    )
    return f"""transform(split(translate({delimited}, '()', ''), '[|]'),
        component -> transform(split(component, ';'),
            ring -> transform(split(ring, ','), pair -> {point})))"""


def _is_well_formed(geom: Sql) -> Sql:
    ring_is_complete = f"""CASE {dimension(geom)}
        WHEN {POLYGON} THEN size(ring) >= 4 AND ring[0] = element_at(ring, -1)
        WHEN {LINE} THEN size(ring) >= 2 ELSE true END"""
    return f"""forall({rings(geom)}, ring -> {ring_is_complete})
        AND forall({vertices(geom)}, p -> {_is_finite("p.x")} AND {_is_finite("p.y")})"""


def to_wkt(geom: Sql = "geom") -> Sql:
    """Serialize a geometry to WKT that round-trips to the same coordinates."""

    def format_list(items: Sql, item_name: str, item_expr: Sql) -> Sql:
        return f"concat('(', array_join(transform({items}, {item_name} -> {item_expr}), ', '), ')')"

    def format_component(component: Sql) -> Sql:
        pair = "concat(p.x, ' ', p.y)"
        path = format_list(f"{component}[0]", "p", pair)
        polygon = format_list(component, "ring", format_list("ring", "p", pair))
        return f"if({dimension(geom)} IN ({POINT}, {LINE}), {path}, {polygon})"

    multi_body = format_list(
        f"{geom}.components", "component", format_component("component")
    )
    return f"""concat(upper({geom}.kind), ' ', CASE
        WHEN size({geom}.components) = 0 THEN 'EMPTY'
        WHEN startswith({geom}.kind, 'Multi') THEN {multi_body}
        ELSE {format_component(f"{geom}.components[0]")} END)"""


def box_to_wkt(box: Box) -> Sql:
    """Serialize a box as :func:`to_wkt` would its polygon, without building the geometry first."""
    template = "POLYGON ((%1$s %2$s, %3$s %2$s, %3$s %4$s, %1$s %4$s, %1$s %2$s))"
    return (
        f"format_string('{template}', {', '.join(f'string({bound})' for bound in box)})"
    )

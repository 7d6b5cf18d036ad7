"""OSM XML renderers as pure Column expressions.

Rules: attributes are written name="value" separated by one space, a NULL
attribute is left out and an empty string kept, an element with no children
self-closes, and nothing is indented. Attribute values are escaped with
``escape_attribute``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mapextract.functions.text import double_text, escape_attribute, format_fixed7, format_timestamp, shortest_text

GENERATOR = "mapextract"

# Document framing: the XML declaration and <osm> start tag, and the closing tag.
OSM_VERSION = "0.6"
HEADER_ATTRIBUTES = [
    ("version", OSM_VERSION),
    ("copyright", "OpenStreetMap and contributors"),
    ("attribution", "http://www.openstreetmap.org/copyright"),
    ("license", "http://opendatacommons.org/licenses/odbl/1-0/"),
]
FOOTER = "</osm>"


def header_line(generator: str = GENERATOR) -> str:
    attrs = [("version", OSM_VERSION), ("generator", generator)] + HEADER_ATTRIBUTES[1:]
    body = " ".join(f'{k}="{v}"' for k, v in attrs)
    return f'<?xml version="1.0" encoding="UTF-8"?><osm {body}>'


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def attr(name: str, value: Column, escape: bool = True) -> Column:
    """name="value", or NULL when the value is NULL."""
    text = value.cast("string")
    if escape:
        text = escape_attribute(text)
    return F.concat(F.lit(f'{name}="'), text, F.lit('"'))


def bool_text(c: Column) -> Column:
    return F.when(c, F.lit("true")).when(~c, F.lit("false"))


def element(name: str, attributes: list[Column], children: Column | None = None) -> Column:
    """<name a="1" b="2"/> or <name a="1" b="2">children</name>."""
    attrs = F.concat_ws(" ", *attributes)
    open_tag = F.concat(F.lit(f"<{name}"), F.when(attrs == "", F.lit("")).otherwise(F.concat(F.lit(" "), attrs)))
    if children is None:
        return F.concat(open_tag, F.lit("/>"))
    kids = F.coalesce(children, F.lit(""))
    return F.when(kids == "", F.concat(open_tag, F.lit("/>"))).otherwise(
        F.concat(open_tag, F.lit(">"), kids, F.lit(f"</{name}>"))
    )


def tag_xml(tag: Column) -> Column:
    """<tag k="K" v="V"/> for one (k, v) struct."""
    return element("tag", [attr("k", tag["k"]), attr("v", tag["v"])])


def tag_element(k: Column | str, v: Column | str) -> Column:
    return element("tag", [attr("k", _c(k)), attr("v", _c(v))])


def tags_xml(tags: Column | str) -> Column:
    """All tags of an array, in array order; NULL for a NULL array."""
    return F.array_join(F.transform(_c(tags), tag_xml), "")


def member_xml(member: Column) -> Column:
    """<member type="t" ref="id" role="r"/>; the type attribute is left out when NULL."""
    return element(
        "member", [attr("type", member["type"]), attr("ref", member["ref"]), attr("role", member["role"])]
    )


def members_xml(members: Column | str) -> Column:
    return F.array_join(F.transform(_c(members), member_xml), "")


def way_nodes_xml(nodes: Column | str) -> Column:
    """One <nd ref="id"/> per reference, in array order."""
    return F.array_join(F.transform(_c(nodes), lambda n: F.concat(F.lit('<nd ref="'), n.cast("string"), F.lit('"/>'))), "")


def meta_attributes(prefix: str = "") -> list[Column]:
    """id, visible, version, changeset, timestamp, user, uid, in that order."""
    p = prefix
    return [
        attr("id", F.col(f"{p}id"), escape=False),
        attr("visible", bool_text(F.col(f"{p}visible")), escape=False),
        attr("version", F.col(f"{p}version"), escape=False),
        attr("changeset", F.col(f"{p}changeset"), escape=False),
        attr("timestamp", format_timestamp(F.col(f"{p}timestamp")), escape=False),
        attr("user", F.col(f"{p}user")),
        attr("uid", F.col(f"{p}uid"), escape=False),
    ]


def degrees_text(deg: Column) -> Column:
    """Seven-decimal text of a decoded coordinate, recovered exactly from the double."""
    return format_fixed7(F.round(deg * F.lit(1e7)).cast("bigint"))


def node_xml(prefix: str = "") -> Column:
    """Node line from typed node columns (id ... uid, lat, lon, tags)."""
    p = prefix
    attrs = meta_attributes(p) + [
        attr("lat", degrees_text(F.col(f"{p}lat")), escape=False),
        attr("lon", degrees_text(F.col(f"{p}lon")), escape=False),
    ]
    return element("node", attrs, tags_xml(F.col(f"{p}tags")))


def way_xml(prefix: str = "") -> Column:
    """Way line: tags, then node references."""
    p = prefix
    kids = F.concat_ws("", tags_xml(F.col(f"{p}tags")), way_nodes_xml(F.col(f"{p}nodes")))
    return element("way", meta_attributes(p), kids)


def relation_xml(prefix: str = "") -> Column:
    """Relation line: tags, then members."""
    p = prefix
    kids = F.concat_ws("", tags_xml(F.col(f"{p}tags")), members_xml(F.col(f"{p}members")))
    return element("relation", meta_attributes(p), kids)


def bounds_xml(minlon: Column, minlat: Column, maxlon: Column, maxlat: Column) -> Column:
    """<bounds minlat minlon maxlat maxlon/>, latitude first, values as passed."""
    return element(
        "bounds",
        [
            attr("minlat", double_text(minlat), escape=False),
            attr("minlon", double_text(minlon), escape=False),
            attr("maxlat", double_text(maxlat), escape=False),
            attr("maxlon", double_text(maxlon), escape=False),
        ],
    )


def bounds_text(box) -> str:
    """The bounds line of one box known on the driver, same text as ``bounds_xml``."""
    values = [("minlat", box.minlat), ("minlon", box.minlon), ("maxlat", box.maxlat), ("maxlon", box.maxlon)]
    return "<bounds " + " ".join(f'{k}="{shortest_text(v)}"' for k, v in values) + "/>"

"""Extract tag links, the meta description and comments from HTML, entirely in the JVM.

Each regex scans from the start of the page and skips comments, scripts, styles and other tags as whole
tokens, which prevents false matches inside them. The scan uses only possessive quantifiers, so it runs in
linear time and constant stack space, even on very long or malformed pages.
"""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from waxtally.functions import to_column

_COMMENT_TEXT = r"(?:[^-]++|-(?!->))*+"
_REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>?+"""
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_MARKUP = "|".join(
    [
        rf"<!--{_COMMENT_TEXT}(?:-->)?+",
        rf"<script(?=[\s/>]){_REST_OF_TAG}(?:[^<]++|<(?!/script[\s/>]))*+",
        rf"<style(?=[\s/>]){_REST_OF_TAG}(?:[^<]++|<(?!/style[\s/>]))*+",
        rf"</?[a-z]{_REST_OF_TAG}",
    ]
)

# Spark map lookups are linear scans, so the most common entities come first.
_ESCAPES = {"amp;": "&", "lt;": "<", "gt;": ">", "quot;": '"'}
_ENTITIES = _ESCAPES | {
    name: text for name, text in html5.items() if name.endswith(";")
}
_BARE_ENTITIES = {name: text for name, text in html5.items() if not name.endswith(";")}
# HTML interprets numeric character references 128 to 159 as Windows-1252.
_CP1252_CHARACTERS = {
    chr(n): bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)
}


def _until_tag_pattern(stop_pattern: str) -> str:
    """Build a regex that consumes all text and markup before the first tag matching `stop_pattern`."""
    return rf"(?:[^<]++|(?!{stop_pattern})(?:{_MARKUP}|<))*+"


def _attribute_prefix_pattern(element: str, attribute: str) -> str:
    """Build a regex that matches an element's start tag up to the value of the given attribute."""
    other_attributes = rf"(?:[\s/]*+(?!{attribute}[\s/=>]){_ATTRIBUTE})*+"
    return rf"<{element}(?=[\s/]){other_attributes}[\s/]*+{attribute}\s*+=\s*+"


def extract_tag_anchors(html: Column | str) -> Column:
    """Extract the inner HTML of every anchor with the class 'tag', in document order."""
    tag_class = r"""(?-i:"(?:[^"]*\s)?tag[\s"]|'(?:[^']*\s)?tag[\s']|tag[\s>])"""
    prefix = _until_tag_pattern(_attribute_prefix_pattern("a", "class") + tag_class)
    inner_html = _until_tag_pattern(r"</?a[\s/>]")
    return regexp_extract_all(
        html, lit(rf"(?i)\G{prefix}<a{_REST_OF_TAG}({inner_html})"), 1
    )


def extract_meta_description(html: Column | str) -> Column:
    """Extract the undecoded content of the first meta element named 'description', or an empty string if absent."""
    name_value = r"""(?-i:"description"|'description'|description[\s>])"""
    content = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    prefix = _until_tag_pattern(_attribute_prefix_pattern("meta", "name") + name_value)
    return regexp_extract(
        html,
        rf"(?i)\A{prefix}{_attribute_prefix_pattern('meta', 'content')}{content}",
        1,
    )


def comments(html: Column | str) -> Column:
    """Extract the text of every HTML comment, in document order."""
    return regexp_extract_all(
        html, lit(rf"(?i)\G{_until_tag_pattern('<!--')}<!--({_COMMENT_TEXT})"), 1
    )


def extract_visible_texts(fragments: Column | str) -> Column:
    """Strip markup and decode entities in an array of HTML fragments, preserving whitespace."""
    stripped = transform(
        fragments, lambda fragment: regexp_replace(fragment, f"(?i){_MARKUP}", "")
    )
    return transform(stripped, decode_entities)


def decode_entities(text: Column | str) -> Column:
    """Decode named and numeric character references, leaving unknown ones unchanged."""
    text = to_column(text)
    pieces = regexp_extract_all(text, lit("&[^&]*|[^&]+"), 0)
    decoded = array_join(transform(pieces, _decode_leading_entity), "")
    return when(text.contains("&"), decoded).otherwise(text)


def escape(text: Column | str) -> Column:
    """Escape text for use in an HTML element or a double-quoted attribute."""
    for name, character in _ESCAPES.items():
        text = replace(text, lit(character), lit(f"&{name}"))
    return text


def _decode_leading_entity(piece: Column) -> Column:
    bare_entity_pattern = "|".join(sorted(_BARE_ENTITIES, key=len, reverse=True))
    decoders = {
        r"\A&#[xX]([0-9a-fA-F]+);?": lambda digits: _decode_code_point(digits, 16),
        r"\A&#([0-9]+);?": lambda digits: _decode_code_point(digits, 10),
        r"\A&(\w+;)": lambda name: _lookup_entity(_ENTITIES, name),
        rf"\A&({bare_entity_pattern})": lambda name: _lookup_entity(
            _BARE_ENTITIES, name
        ),
    }
    candidates = [
        when(
            piece.rlike(pattern),
            concat(
                decoder(regexp_extract(piece, pattern, 1)),
                regexp_replace(piece, pattern, ""),
            ),
        )
        for pattern, decoder in decoders.items()
    ]
    return coalesce(*candidates, piece)


def _lookup_entity(entities: dict[str, str], name: Column) -> Column:
    return try_element_at(
        from_json(lit(json.dumps(entities)), "map<string,string>"), name
    )


def _decode_code_point(digits: Column, base: int) -> Column:
    """Decode a Unicode code point, returning the replacement character if it is invalid."""
    code_point = when(digits.rlike(r"\A0*.{1,7}\z"), conv(digits, base, 10).cast("int"))
    character = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    return when(
        code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF),
        translate(
            character, "".join(_CP1252_CHARACTERS), "".join(_CP1252_CHARACTERS.values())
        ),
    ).otherwise("\N{REPLACEMENT CHARACTER}")

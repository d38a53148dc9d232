"""Column expressions that decode HTML character references using the Python standard library's entity tables."""

import html
import html.entities
import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogwatch.functions.text import ColumnOrName, as_column, bind_once, non_empty

# Spark map lookups are linear scans, so sort by code point to put the most common entities first.
_NAMED_ENTITIES = {
    f"&{name}": text
    for name, text in sorted(html.entities.html5.items(), key=lambda entry: entry[1])
}
_TERMINATED_ENTITIES = {
    name: text for name, text in _NAMED_ENTITIES.items() if name.endswith(";")
}
# Legacy entities that are valid without a trailing semicolon.
_UNTERMINATED_ENTITIES = {
    name: text
    for name, text in _NAMED_ENTITIES.items()
    if name not in _TERMINATED_ENTITIES
}
# Numeric references that do not decode to their own code point: control characters and Windows-1252 printables.
_REMAPPED_CODE_POINTS = {
    code: text
    for code in range(0xA0)
    if (text := html.unescape(f"&#{code};")) != chr(code)
}


def decode_entities(text: ColumnOrName) -> Column:
    """Decode each named and numeric character reference once, matching :func:`html.unescape`."""
    # Fast path: replace quotes first, since JSON payloads contain dozens of them and rarely any other entity.
    return bind_once(
        F.replace(as_column(text), F.lit("&quot;"), F.lit('"')), _decode_all
    )


def _decode_all(text: Column) -> Column:
    decoded = F.array_join(
        F.transform(F.split(text, "(?=&)"), _decode_leading_entity), ""
    )
    return F.when(text.contains("&"), decoded).otherwise(text)


def _decode_leading_entity(piece: Column) -> Column:
    """Decode the character reference at the start of ``piece``, if there is one."""
    decoders = {
        "^&[A-Za-z0-9]+;": lambda name: _map_lookup(_TERMINATED_ENTITIES, name),
        "^&#(?:[0-9]+|[xX][0-9a-fA-F]+);?": lambda number: bind_once(
            _parse_code_point(number), _decode_code_point
        ),
        f"^(?:{'|'.join(sorted(_UNTERMINATED_ENTITIES, key=len, reverse=True))})": lambda name: _map_lookup(
            _UNTERMINATED_ENTITIES, name
        ),
    }
    candidates = []
    for pattern, decode in decoders.items():
        reference = F.regexp_extract(piece, pattern, 0)
        candidates.append(
            F.when(
                piece.rlike(pattern),
                F.concat(decode(reference), F.substr(piece, F.length(reference) + 1)),
            )
        )
    return F.coalesce(*candidates, piece)


def _map_lookup(mapping: dict, key: Column) -> Column:
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), "map<string, string>"), key
    )


def _parse_code_point(reference: Column) -> Column:
    """Parse the code point of a numeric character reference, or return null on overflow."""
    hex_digits = non_empty(
        F.regexp_extract(reference, "^&#[xX]0*([0-9a-fA-F]{1,6});?$", 1)
    )
    return F.coalesce(
        F.conv(hex_digits, 16, 10), F.regexp_extract(reference, "^&#([0-9]+)", 1)
    ).try_cast("int")


def _decode_code_point(code: Column) -> Column:
    # Prepend a byte-order mark so the decoder cannot mistake the character itself for one.
    encoded = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0")))
    return (
        F.when(
            code.isNull() | (code > 0x10FFFF) | code.between(0xD800, 0xDFFF),
            "\N{REPLACEMENT CHARACTER}",
        )
        .when(code.between(0xFDD0, 0xFDEF) | (code % 0x10000 >= 0xFFFE), "")
        .otherwise(
            F.coalesce(
                _map_lookup(_REMAPPED_CODE_POINTS, code.cast("string")),
                F.decode(encoded, "UTF-32"),
            )
        )
    )

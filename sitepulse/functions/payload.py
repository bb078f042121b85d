"""Parsing of the ``values`` and ``metadata`` texts of uplink documents.

Payloads arrive as JSON objects or as Python-literal dict text (single quotes,
``None``/``True``/``False``). Both become ``map<string,string>`` whose values
are the JSON text of each value (strings unquoted, JSON null as SQL null,
nested objects as JSON text)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_MAP = T.MapType(T.StringType(), T.StringType())
_STRICT = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
_LENIENT = {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}

# Bare Python constants and their JSON spelling.
_PY_CONSTANTS = [("None", "null"), ("True", "true"), ("False", "false")]
# One step per escape, not per character: long notes must not exhaust the stack.
_QUOTED = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+\""""


def _pythonish_to_json(text: Column) -> Column:
    """Spell constants outside quotes as JSON does; null where the text already
    holds a JSON constant, which Python does not know."""
    out = text
    for word, json_word in _PY_CONSTANTS:
        out = F.regexp_replace(out, rf"""\G((?:{_QUOTED}|(?!{word}\b)\w++|[^'"\w]++)*+){word}\b""", rf"$1{json_word}")
    return F.when(~F.regexp_replace(text, _QUOTED, "").rlike(r"\b(?:null|true|false)\b"), out)


def _whole(text: Column, parsed: Column) -> Column:
    """``parsed`` unless text follows the object, which the JSON reader ignores."""
    return F.when(text.rlike(r"\}\s*$"), parsed)


def parse_payload(text) -> Column:
    """Payload text to a map: JSON first, then Python-literal dict text, else
    an empty map (null, scalars, lists and junk included)."""
    text = F.col(text) if isinstance(text, str) else text
    as_json = _whole(text, F.from_json(text, TEXT_MAP, _STRICT))
    as_python = _whole(text, F.from_json(_pythonish_to_json(text), TEXT_MAP, _LENIENT))
    return F.coalesce(as_json, as_python, F.create_map().cast(TEXT_MAP))


# A JSON number outside quotes, and the mark that carries it through the JSON reader,
# which would write 10268000.0 as 1.0268E7.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?=\s*[,}\]])"
_MARK = "\ue000"


def _marked(text: Column) -> Column:
    """Numbers as marked strings."""
    return F.regexp_replace(text, rf"""\G((?:{_QUOTED}|[^'"0-9-]++)*+)({_NUMBER})""", rf'$1"{_MARK}$2"')


def _unmarked(parsed: Column) -> Column:
    """Marked numbers as they were written, inside nested JSON text too."""
    return F.transform_values(parsed, lambda _, v: F.regexp_replace(v, f'"?{_MARK}([0-9.eE+-]+)"?', "$1"))


def parse_payload_text(text) -> Column:
    """As :func:`parse_payload`, with numbers kept as they are written in the text."""
    text = F.col(text) if isinstance(text, str) else text
    return _unmarked(parse_payload(_marked(text)))


def parse_json_text(text: Column) -> Column:
    """JSON object text to a map with numbers as written; null for anything else."""
    marked = _marked(text)
    return _unmarked(_whole(marked, F.from_json(marked, TEXT_MAP, _STRICT)))


def payload_is_bad(text) -> Column:
    """True when the payload text is null or parses as neither form."""
    text = F.col(text) if isinstance(text, str) else text
    as_json = F.from_json(text, TEXT_MAP, _STRICT)
    as_python = F.from_json(_pythonish_to_json(text), TEXT_MAP, _LENIENT)
    return _whole(text, F.coalesce(as_json, as_python)).isNull()


def numeric_fields(text, fields: list[str]) -> Column:
    """The named numeric fields of a payload as a struct of doubles, keys
    compared case-insensitively and the later of two equal keys winning;
    null fields where the key is absent, its value is not a number, or the
    text is not a JSON object or Python-literal dict.

    One parse straight into a fixed struct: the text is lower-cased first
    (harmless for numbers and for the literals true, false, null and None),
    so no map is built and no per-entry lambda runs. Only a text with single quotes
    and JSON constants, which may be neither form, is parsed strictly before."""
    text = F.col(text) if isinstance(text, str) else text
    mixed = text.contains("'") & text.rlike(r"\b(?:null|true|false)\b")
    readable = F.when(mixed, F.to_json(parse_payload(text))).otherwise(_whole(text, text))
    lowered = F.regexp_replace(F.lower(readable), r"([:\[,]\s*)none(?=\s*[,}\]])", "$1null")
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    parsed = F.from_json(lowered, schema, _LENIENT)
    return F.struct(*[parsed[f].try_cast("double").alias(f) for f in fields])


def last_field(payload: Column, field: str) -> Column:
    """Value of ``field`` in a payload map, keys compared case-insensitively;
    when several keys match, the one later in the text wins."""
    hits = F.filter(F.map_entries(payload), lambda e: F.lower(e["key"]) == F.lit(field))
    return F.try_element_at(hits, F.lit(-1))["value"]


def as_number(text: Column) -> Column:
    """Text to double, null when it is not a number."""
    return text.try_cast("double")

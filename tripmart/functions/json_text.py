"""Extract a JSON object's top-level members as raw text, with no limits on their values.

Spark's JSON parsers reject an entire document for one long number, deep nesting or a nested
duplicate key. They also ignore trailing content and round numbers before the original digits can
be read. This module instead validates objects against the RFC 8259 grammar, in the JVM.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep Java's regex engine from backtracking or recursing.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_SCALAR = rf"{_NUMBER}|{_STRING}|true|false|null"
_MEMBER = rf"{_STRING}{_WHITESPACE}:{_WHITESPACE}(?:{_SCALAR}|\[\]){_WHITESPACE}"
_FLAT_OBJECT = rf"\A{_WHITESPACE}\{{{_WHITESPACE}(?:{_MEMBER}(?:,{_WHITESPACE}{_MEMBER})*+)?+\}}{_WHITESPACE}\z"

# Once an object is known to be flat, a more lenient pattern finds the same members faster.
_LENIENT_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NAME_OR_VALUE = rf"{_LENIENT_STRING}|[-+.0-9A-z]++"

# Transition table for a pushdown automaton. Each key is the current state followed by the token
# type (s for a string, x for any other scalar). The value replaces that state on top of the
# stack. The states are:
#   S, E        before and after the top-level object
#   o, k, c     in an object: at its start, before a key, before a colon
#   v, m        before and after a member's value
#   a, e, n     in an array: at its start, before and after an element
_STATE_TRANSITIONS = {
    **{"S{": "oE", "o}": "", "os": "c", "ks": "c", "c:": "v", "m,": "k", "m}": ""},
    **{"a]": "", "n,": "e", "n]": ""},
    **{
        state + token: pushed_state + next_state
        for state, next_state in ("vm", "an", "en")
        for token, pushed_state in (("s", ""), ("x", ""), ("{", "o"), ("[", "a"))
    },
}


def extract_top_level_tokens(payload: Column) -> Column:
    """Return alternating raw keys and values, or null unless the payload is exactly one object.

    Strings keep their quotes, and every nested array or object is replaced with `[]`.
    """
    flat_object = F.when(payload.rlike(_FLAT_OBJECT), payload).when(
        payload.contains("}"), _collapse_nested_values(payload)
    )
    return F.regexp_extract_all(flat_object, F.lit(_NAME_OR_VALUE), 0)


def scalar_text(written: Column) -> Column:
    """Unquote and unescape strings, convert JSON null to null, and leave other tokens unchanged."""
    unescaped = F.get_json_object(F.concat(F.lit("["), written, F.lit("]")), "$[0]")
    return (
        F.when(~written.startswith('"'), F.nullif(written, F.lit("null")))
        .when(~written.contains("\\"), F.btrim(written, F.lit('"')))
        .otherwise(F.coalesce(unescaped, written))
    )


def json_type_of(written: Column) -> Column:
    """Classify a raw token as 'number', 'string', 'null' or 'other' (boolean, array or object)."""
    return (
        F.when(written.startswith('"'), "string")
        .when(written == "null", "null")
        .when(written.isin("true", "false", "[]"), "other")
        .otherwise("number")
    )


def _collapse_nested_values(payload: Column) -> Column:
    """Validate an object token by token, replacing nested values with `[]`; null if malformed."""
    transitions = F.create_map(*map(F.lit, chain(*_STATE_TRANSITIONS.items())))

    def consume_token(state: Column, token: Column) -> Column:
        token_type = (
            F.when(token.isin(*"{}[]:,"), token)
            .when(token.startswith('"') & (token != '"'), "s")
            .when((F.length(token) > 1) | token.between("0", "9"), "x")
        )
        next_states = F.try_element_at(
            transitions, F.concat(F.left(state.stack, F.lit(1)), token_type)
        )
        is_top_level_value = state.stack == "vE"
        output_token = F.when(
            is_top_level_value & token.isin("{", "["), "[]"
        ).otherwise(token)
        is_nested = F.octet_length(state.stack) > 2
        text = F.when(is_nested, state.text).otherwise(
            F.concat(state.text, output_token)
        )
        stack = F.concat(next_states, F.substr(state.stack, F.lit(2)))
        return F.struct(stack.alias("stack"), text.alias("text"))

    tokens = F.regexp_extract_all(payload, F.lit(rf"{_SCALAR}|[^ \t\r\n]"), 0)
    initial_state = F.expr("struct('S' AS stack, '' AS text)")
    return F.aggregate(
        tokens,
        initial_state,
        consume_token,
        lambda state: F.when(state.stack == "E", state.text),
    )

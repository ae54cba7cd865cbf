"""Translation of the Python regular expressions used in rules to the Java syntax that Spark runs.

Java uses a stack frame for each repetition of a group, so a long input could overflow the stack and crash the
executor. Patterns with repeated groups therefore run in a Python UDF.
"""

import re
import unicodedata
import warnings
from functools import lru_cache

from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession

from assayline.errors import RuleError
from assayline.functions.python_text import apply_text_udf

# Enable Unicode character classes and case folding, and treat only the line feed as a line terminator.
_UNICODE_FLAGS = "(?Ud)"
_ASCII_FLAGS = "(?d)"

_WORD = r"[\p{L}\p{N}_]"
_UNICODE_ESCAPES = {
    r"\w": _WORD,
    r"\W": r"[^\p{L}\p{N}_]",
    r"\s": r"[\s\x1c-\x1f]",
    r"\S": r"[^\s\x1c-\x1f]",
    r"\b": f"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))",
    r"\B": f"(?:(?<={_WORD})(?={_WORD})|(?<!{_WORD})(?!{_WORD}))",
}
_OTHER_ESCAPES = {r"\Z": r"\z", r"\v": r"\x0b"}

_ESCAPE = r"\\N\{[^}]*\}|\\0[0-7]{0,2}|\\[0-3][0-7]{2}|\\."
_SYNTAX = re.compile(
    rf"(?P<escape>{_ESCAPE})"
    r"|\[(?P<negated>\^?)(?P<members>\]?(?:\\.|[^\]\\])*)\]"
    r"|\(\?P<(?P<group>\w+)>"
    r"|\(\?P=(?P<same_as>\w+)\)"
    r"|(?P<comment>\(\?#[^)]*\))"
    r"|\(\?(?P<flags>[aimsux]+)\)"
    r"|\{(?P<repeats>\d+|\d*,\d*)\}"
    r"|\{",
    re.DOTALL,
)
_STACK_HEAVY_QUANTIFIER = re.compile(r"\)(?:\s|#.*\n)*+[*+{]|,\d{4,}\}")


def contains_pattern(text: Column, pattern: object) -> Column:
    """Check whether a Python-style regex matches anywhere in ``text``."""
    if needs_python_regex(pattern):
        compiled = _compile(pattern)
        return apply_text_udf(
            lambda value: compiled.search(value) is not None, text, "boolean"
        )
    return text.rlike(java_pattern(pattern))


def needs_python_regex(pattern: object) -> bool:
    """Check for a repeated group or a quantifier upper bound of 1,000 or more. Invalid patterns raise ``RuleError``."""

    def mask_token(match: re.Match) -> str:
        return {"escape": "x", "members": "x", "comment": ""}.get(
            match.lastgroup, match.group()
        )

    return (
        _STACK_HEAVY_QUANTIFIER.search(
            _SYNTAX.sub(mask_token, _compile(pattern).pattern)
        )
        is not None
    )


@lru_cache(maxsize=1024)
def java_pattern(pattern: str) -> str:
    """Translate ``pattern`` to Java syntax, validating it up front so it cannot fail a scan shared by other rules."""
    translated = _to_java_regex(_compile(pattern))
    try:
        SparkSession.active().sql(
            "SELECT '' RLIKE :pattern FROM VALUES (0)", args={"pattern": translated}
        ).first()
    except PySparkException as error:
        raise RuleError(
            f"the pattern {pattern!r} uses syntax that Spark does not support"
        ) from error
    return translated


def _compile(pattern: object) -> re.Pattern:
    if not isinstance(pattern, str):
        raise RuleError(f"a pattern must be text, not {pattern!r}")
    try:
        with warnings.catch_warnings(action="ignore", category=FutureWarning):
            return re.compile(pattern)
    except (re.error, OverflowError, RecursionError) as error:
        raise RuleError(f"invalid pattern {pattern!r}: {error}") from error


def _to_java_regex(compiled: re.Pattern) -> str:
    ascii_only = compiled.flags & re.ASCII
    escapes = _OTHER_ESCAPES if ascii_only else _OTHER_ESCAPES | _UNICODE_ESCAPES

    def translate_escape(token: str) -> str:
        if token.startswith(r"\N"):
            return _escape_code_point(unicodedata.lookup(token[3:-1]))
        if token[1] == "0" or len(token) == 4:
            return _escape_code_point(chr(int(token[1:], 8)))
        return escapes.get(token, token)

    def translate_class_member(match: re.Match) -> str:
        token = "\b" if match.group() == r"\b" else match.group()
        return (
            translate_escape(token)
            if token.startswith("\\")
            else _escape_code_point(token)
        )

    def translate_token(match: re.Match) -> str:
        match match.lastgroup:
            case "escape":
                return translate_escape(match.group())
            case "members":
                members = re.sub(
                    rf"(?s){_ESCAPE}|[\[\]&# ]",
                    translate_class_member,
                    match["members"],
                )
                return f"[{match['negated']}{members}]"
            case "group":
                return "("
            case "same_as":
                return rf"(?:\{compiled.groupindex[match['same_as']]})"
            case "comment":
                return ""
            case "flags":
                return f"(?d{re.sub('[au]', '', match['flags'])})"
            case "repeats":
                return match.group().replace("{,", "{0,")
        return r"\{"

    return (_ASCII_FLAGS if ascii_only else _UNICODE_FLAGS) + _SYNTAX.sub(
        translate_token, compiled.pattern
    )


def _escape_code_point(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"

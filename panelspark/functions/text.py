"""Reading JSON documents and numbers kept as text, strictly: the whole text must be one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_END = "end of the document"
_NUMERAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _with_end(text: Column | str) -> Column:
    """The text as the first element of a list whose second element is known.

    Spark's own parser stops at the end of the first value and accepts anything
    after it. Here that would be missing from its place.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_END}"]')))


def is_json(text: Column | str) -> Column:
    """Whether the whole text is one JSON document; false for NULL."""
    return F.coalesce(F.try_variant_get(_with_end(text), "$[1]", "string") == _END, F.lit(False))


def parse_json(text: Column | str) -> Column:
    """The JSON document as a variant, NULL unless the whole text is one."""
    # as a list's only element the document is parsed once, though it is looked at twice
    return F.transform(F.array(_with_end(text)), lambda both: F.when(
        F.try_variant_get(both, "$[1]", "string") == _END, F.try_variant_get(both, "$[0]", "variant")))[0]


def parse_object(text: Column | str) -> Column:
    """The JSON object as map<string, variant>, NULL if the text is anything else."""
    return F.try_variant_get(parse_json(text), "$", "map<string,variant>")


def parse_number(text: Column) -> Column:
    """The decimal numeral as a double, white space around it ignored, else NULL.

    A plain cast also reads "5d", "NaN" and "Infinity", which are no numerals.
    """
    return F.when(text.rlike(_NUMERAL), text.try_cast("double"))

"""Reading named fields from JSON object text held in a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict JSON: single-quoted text and NaN are malformed, as in the JSON standard.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# The parser would spell numbers anew. So each is read as a string that begins with this mark,
# which is then taken off. A number is what follows whole strings and other characters; before
# a colon it would be a key, which JSON forbids, so it is left as it is.
NUMBER_MARK = "\uE000"
_BEFORE_NUMBER = r'\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
_NUMBER = r"((?>-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?))(?!\s*:)"


def _numbers_marked(json: Column) -> Column:
    return F.regexp_replace(json, _BEFORE_NUMBER + _NUMBER, f'$1"{NUMBER_MARK}$2"')


def _marks_removed(value: Column) -> Column:
    return F.regexp_replace(value, f'"?{NUMBER_MARK}([-+.0-9eE]++)"?', "$1")


def json_fields(text: Column | str, names: list[str]) -> Column:
    """Struct of top-level fields of a JSON object, each as text.

    A JSON string gives its content, a number or boolean its characters in the text (1.50
    stays 1.50), an object or array its JSON text. Missing keys, JSON null, invalid JSON
    and non-object values give null. Keys match case-sensitively.
    """
    col = F.col(text) if isinstance(text, str) else text
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    # The parser stops behind the first value; as the only element of an array, text behind it is an error.
    parsed = F.from_json(F.concat(F.lit("["), _numbers_marked(col), F.lit("]")), T.ArrayType(schema), STRICT_JSON)
    fields = F.struct(*[_marks_removed(parsed[0][n]).alias(n) for n in names])
    return F.when((F.size(parsed) == 1) & parsed[0].isNotNull(), fields)


def json_field(line: Column | str, name: str) -> Column:
    """One top-level field of a JSON line as text; null when absent."""
    return json_fields(line, [name]).getField(name)

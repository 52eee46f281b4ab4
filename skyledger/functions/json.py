"""Strict JSON reading as column expressions.

Messages arrive as UTF-8 JSON text. The jobs need more than a declared-schema
parse gives: they must tell malformed text from valid non-object JSON, and a
JSON number from numeric text. Spark's VARIANT type keeps the JSON type of
every value, so all of this stays in built-in, code-generated expressions:

* ``try_parse_json`` rejects single quotes and ``NaN``, but stops after the
  first value. The text is therefore parsed as the first element of an array
  whose second is the text's hash: it is only found there if nothing else
  follows. To imitate that, a text would have to hold its own hash.
* ``schema_of_variant`` names a member's JSON type, which decides whether the
  value fits the declared column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON text of an array whose elements are all integers or null.
_INTEGER_ARRAY = r"^\[((-?[0-9]+|null)(,(-?[0-9]+|null))*)?\]$"


def utf8_text(binary: Column | str) -> Column:
    """Bytes decoded as UTF-8 text; null stays null."""
    return F.col(binary).cast("string") if isinstance(binary, str) else binary.cast("string")


def parse_strict(text: Column) -> Column:
    """The parsed JSON document of ``text`` as a VARIANT, or null.

    Null when the text is null or not strict JSON: single quotes, bare
    ``NaN``, trailing text and empty text all give null. A
    document that is JSON ``null`` gives a variant null, not SQL null.
    """
    return _document(_wrapped(text), text)


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text), F.lit("]")))


def _is_whole(wrapped: Column, text: Column) -> Column:
    """True when ``text`` is one strict JSON value with nothing after it."""
    return F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(text)


def _document(wrapped: Column, text: Column) -> Column:
    return F.when(_is_whole(wrapped, text), F.variant_get(wrapped, "$[0]", "variant"))


def with_parsed(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add column ``out``: the strict JSON parse of column ``text`` (see ``parse_strict``).

    The wrapped parse is staged as its own column first, so the
    document and the test for its end both read it: each text is parsed
    exactly once per row.
    """
    wrapped = f"_{out}_wrapped"
    staged = df.withColumn(wrapped, _wrapped(F.col(text)))
    return staged.withColumn(out, _document(F.col(wrapped), F.col(text))).drop(wrapped)


def with_object(df: DataFrame, text: str, names: list[str], out: str, strict: str) -> DataFrame:
    """Add ``out``: the members ``names`` of the JSON object in column ``text``, a struct of VARIANTs.

    ``out`` is null unless the text is a strict JSON object; ``strict`` tells
    whether it is strict JSON at all. For few members this is much cheaper than
    ``with_parsed``, which copies the whole document out of the parse.
    """
    wrapped = f"_{out}_wrapped"
    staged = df.withColumn(wrapped, _wrapped(F.col(text)))
    staged = staged.withColumn(strict, F.coalesce(_is_whole(F.col(wrapped), F.col(text)), F.lit(False)))
    return staged.withColumn(out, F.when(F.col(strict), F.try_variant_get(wrapped, "$[0]", _members_type(names)))).drop(wrapped)


def is_object(doc: Column) -> Column:
    """True when the parsed document is a JSON object (``{}`` included)."""
    return F.try_variant_get(doc, "$", "struct<_:variant>").isNotNull()


def member(doc: Column, name: str) -> Column:
    """The value under key ``name`` as a VARIANT; SQL null when missing."""
    return F.variant_get(doc, f"$.{name}", "variant")


def is_integer(json_type: Column) -> Column:
    """True for the type name (see ``schema_of_variant``) of a whole number.

    A number written with a zero fraction, such as ``1.0``, is held as a whole
    decimal and counts; one with an exponent is a double and does not.
    """
    return (json_type == "BIGINT") | json_type.endswith(",0)")


def is_number(json_type: Column) -> Column:
    """True for the type name of any JSON number: BIGINT, DECIMAL(p,s) or DOUBLE."""
    return (json_type == "BIGINT") | json_type.startswith("D")


def typed_value(value: Column, data_type: T.DataType, json_type: Column | None = None) -> Column:
    """A VARIANT value when its JSON type fits ``data_type``, else null.

    This is the typing of a declared-schema parse: numbers only for numeric
    columns (numeric text gives null), whole numbers for integer columns,
    strings for text, ``true``/``false`` for booleans. ``json_type`` is the
    name of the value's JSON type where it is at hand already.
    """
    found = F.schema_of_variant(value) if json_type is None else json_type
    if isinstance(data_type, T.StringType):
        fits = found == "STRING"
    elif isinstance(data_type, (T.LongType, T.IntegerType)):
        fits = is_integer(found)
    elif isinstance(data_type, T.DoubleType):
        fits = is_number(found)
    elif isinstance(data_type, T.BooleanType):
        fits = found == "BOOLEAN"
    elif data_type == T.ArrayType(T.IntegerType()):
        fits = found.startswith("ARRAY") & F.to_json(value).rlike(_INTEGER_ARRAY)
    else:
        raise TypeError(f"no JSON typing for {data_type}")
    return F.when(fits, F.try_variant_get(value, "$", data_type.simpleString()))


class Members:
    """Staged columns of a document's members, each computed once per row.

    Spark does not share a subexpression that only appears inside
    conditional branches, so a member's JSON type written inline would be
    recomputed by every test on it. ``with_members`` instead materializes each
    member's VARIANT value and the name of its JSON type as columns.
    """

    def __init__(self, prefix: str):
        self.prefix = prefix

    def value(self, name: str) -> Column:
        return F.col(f"{self.prefix}v_{name}")

    def json_type(self, name: str) -> Column:
        return F.col(f"{self.prefix}t_{name}")

    def string(self, name: str) -> Column:
        return self.typed(name, T.StringType())

    def typed(self, name: str, data_type: T.DataType) -> Column:
        """The member when its JSON type fits ``data_type``, else null (see ``typed_value``)."""
        return typed_value(self.value(name), data_type, self.json_type(name))


def _members_type(names: list[str]) -> str:
    return f"struct<{','.join(f'{n}:variant' for n in names)}>"


def with_members(df: DataFrame, doc: str, names: list[str], prefix: str = "_m",
                 by_position: bool = False) -> tuple[DataFrame, Members]:
    """Add staged value and type columns for each member in ``names``.

    All members come from one read of the document: by key from an object or,
    ``by_position``, from an array whose values stand in the order of ``names``.
    """
    whole = f"{prefix}_all"
    read = df.withColumn(whole, F.try_variant_get(doc, "$", "array<variant>" if by_position else _members_type(names)))
    return stage_members(read, whole, names, prefix, by_position)


def stage_members(df: DataFrame, whole: str, names: list[str], prefix: str = "_m",
                  by_position: bool = False) -> tuple[DataFrame, Members]:
    """Replace ``whole``, a struct or array of VARIANTs, by each member's value and type columns."""
    members = Members(prefix)
    found = [F.get(whole, F.lit(i)) if by_position else F.col(whole)[n] for i, n in enumerate(names)]
    values = df.withColumns({f"{prefix}v_{n}": v for n, v in zip(names, found)}).drop(whole)
    return values.withColumns({f"{prefix}t_{n}": F.schema_of_variant(members.value(n)) for n in names}), members

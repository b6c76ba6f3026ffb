"""Reading nested export records, whether stored as structs, variants or JSON text.

Staging keeps the 14 nested records as JSON text; landed export files keep
them as structs.  The same reading rules apply to both:

* A record that is SQL NULL, unparsable JSON or JSON ``null`` is missing.  Text
  counts as JSON only as a whole: ``{"a": 1} more`` is unparsable.  Of a name
  that an object repeats, the last value counts.
* A field is read by its exact, case-sensitive name.  A missing field or a
  non-scalar value (an object or an array) reads as NULL; numbers and
  booleans read as their text.
* A parameter bag that is a lone object rather than an array is a
  one-element array.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions._cols import as_col, null_of


# ---------------------------------------------------------------- JSON text

def parse_marked(text) -> Column:
    """JSON text parsed together with a mark behind it, for :func:`marked_record`.

    The parser stops at the end of the first value and ignores the rest.  So the text
    becomes the first element of an array and a hash of the text the second; both are
    read back only if the text is exactly one value.
    """
    session = SparkSession.getActiveSession()
    if session is not None:  # by default the parser rejects repeated names
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = as_col(text)
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def marked_record(parsed, text) -> Column:
    """The value that :func:`parse_marked` read from ``text``; NULL if the text isn't one JSON value."""
    parsed = as_col(parsed)
    whole = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(as_col(text))
    return F.when(whole, F.try_variant_get(parsed, "$[0]", "variant"))


def parse_record(text) -> Column:
    """JSON text to a variant; NULL for SQL NULL and unparsable text."""
    return F.element_at(F.transform(F.array(parse_marked(text)), lambda p: marked_record(p, text)), 1)


def computed_here(c) -> Column:
    """``c``, computed once in the projection that holds it.

    The optimizer copies plain expressions into filters and later projections that use
    them.  It leaves an expression alone that depends on a row's number, as this one
    formally does.
    """
    return F.when(F.monotonically_increasing_id() >= 0, as_col(c))


def drop_json_null(v) -> Column:
    """A variant holding JSON null becomes SQL NULL."""
    v = as_col(v)
    return F.when(~F.is_variant_null(v), v)


def _json_path(path) -> str:
    if isinstance(path, str):
        path = (path,)
    return "$" + "".join(f"['{p}']" for p in path)


def variant_scalar_text(v, path) -> Column:
    """Text of the scalar at ``path`` of a variant; NULL if missing, JSON null or non-scalar."""
    v = as_col(v)
    p = _json_path(path)
    text = F.try_variant_get(v, p, "string")
    sub = F.try_variant_get(v, p, "variant")
    # Objects and arrays cast to their JSON text, which starts with { or [;
    # only then is the (rarer) type check needed.
    suspicious = F.substring(text, 1, 1).isin("{", "[")
    non_scalar = F.schema_of_variant(sub).rlike("^(OBJECT|ARRAY)")
    return F.when(text.isNull(), None).when(suspicious & non_scalar, None).otherwise(text)


def variant_text_if_scalar(text, v, path) -> Column:
    """``text`` (a variant read at ``path``) unless the value there is an object or array.

    Objects and arrays cast to their JSON text, which starts with { or [; only
    then is the type of the value looked up.
    """
    text = as_col(text)
    sub = F.try_variant_get(as_col(v), _json_path(path), "variant")
    suspicious = F.substring(text, 1, 1).isin("{", "[")
    return F.when(suspicious & F.schema_of_variant(sub).rlike("^(OBJECT|ARRAY)"),
                  F.lit(None)).otherwise(text)


def variant_scalar_bigint(v, path) -> Column:
    """64-bit integer at ``path`` of a variant; NULL if missing, non-numeric or non-scalar."""
    return F.try_variant_get(as_col(v), _json_path(path), "bigint")


def variant_elements(v) -> Column:
    """Elements of a variant array; a lone non-array value is a one-element array."""
    v = as_col(v)
    arr = F.try_variant_get(v, "$", "array<variant>")
    return F.coalesce(arr, F.when(v.isNotNull(), F.array(v)))


# Typed shape of one parameter and of a parameter bag.
PARAM_ELEMENT_TYPE = "struct<key:string,value:struct<string_value:string,int_value:bigint>>"
PARAM_ARRAY_TYPE = f"array<{PARAM_ELEMENT_TYPE}>"

# JSON text that might put an object, an array (or, for the integer slot, text
# or a boolean) where a parameter scalar belongs.  Only such rows need the
# element-by-element reading; all others are cast in one vectorised step.
PARAM_TEXT_NEEDS_CHECK = r'"(key|string_value)"\s*:\s*[\[{]|"int_value"\s*:\s*[\[{"tf]'


def variant_params_fast(v) -> Column:
    """Parameter bag of a variant as ``array<struct<key, value<string_value, int_value>>>``.

    Exact for bags whose keys and string values are scalars and whose integer
    values are numbers; a lone non-array value is a one-element bag.
    """
    v = as_col(v)
    arr = F.try_variant_get(v, "$", PARAM_ARRAY_TYPE)
    lone = F.array(F.try_variant_get(v, "$", PARAM_ELEMENT_TYPE))
    return F.coalesce(arr, F.when(v.isNotNull(), lone))


def variant_params_checked(v) -> Column:
    """Parameter bag read element by element: a non-scalar key or value reads as NULL."""
    return F.transform(variant_elements(v), lambda p: F.struct(
        variant_scalar_text(p, "key").alias("key"),
        F.struct(variant_scalar_text(p, ("value", "string_value")).alias("string_value"),
                 variant_scalar_bigint(p, ("value", "int_value")).alias("int_value")
                 ).alias("value")))


def variant_params(v, text=None) -> Column:
    """Parameter bag of a variant; uses the fast cast unless ``text`` needs the exact check."""
    if text is None:
        return variant_params_checked(v)
    return F.when(as_col(text).rlike(PARAM_TEXT_NEEDS_CHECK),
                  variant_params_checked(v)).otherwise(variant_params_fast(v))


def variant_is_object(v) -> Column:
    return F.try_variant_get(as_col(v), "$", "map<string,variant>").isNotNull()


# ---------------------------------------------------------------- structs

def _field_type(dtype: T.DataType, path) -> T.DataType | None:
    if isinstance(path, str):
        path = (path,)
    for name in path:
        if not isinstance(dtype, T.StructType):
            return None
        match = [f for f in dtype.fields if f.name == name]
        if not match:
            return None
        dtype = match[0].dataType
    return dtype


def _get_path(c: Column, path) -> Column:
    if isinstance(path, str):
        path = (path,)
    for name in path:
        c = c.getField(name)
    return c


_SCALARS = (T.StringType, T.NumericType, T.BooleanType, T.DateType,
            T.TimestampType, T.TimestampNTZType)


def struct_scalar_text(c, dtype: T.DataType, path) -> Column:
    """Text of a scalar struct field by exact name; NULL if missing or non-scalar."""
    ftype = _field_type(dtype, path)
    if ftype is None or not isinstance(ftype, _SCALARS):
        return null_of("string")
    value = _get_path(as_col(c), path)
    return value if isinstance(ftype, T.StringType) else value.cast("string")


def struct_scalar_bigint(c, dtype: T.DataType, path) -> Column:
    """64-bit integer struct field by exact name; NULL if missing or not numeric."""
    ftype = _field_type(dtype, path)
    if ftype is None or not isinstance(ftype, (T.NumericType, T.StringType)):
        return null_of("bigint")
    return _get_path(as_col(c), path).try_cast("bigint") if isinstance(
        ftype, T.StringType) else _get_path(as_col(c), path).cast("bigint")


# ---------------------------------------------------------------- writing

def records_to_json(c) -> Column:
    """A nested record as JSON text, keeping NULL fields as JSON null.

    A NULL record stays SQL NULL; arrays keep their order.
    """
    return F.to_json(as_col(c), {"ignoreNullFields": "false"})

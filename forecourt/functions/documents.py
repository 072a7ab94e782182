"""Strict JSON parsing with no partial results."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from forecourt.functions import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# The field name is random so that input cannot spoof it to close or reopen the envelope.
_END_SENTINEL = f"seal{uuid4().hex}"


def parse_strict_json(text: ColumnOrName, schema: StructType | ArrayType) -> Column:
    """Parse exactly one JSON object or array of objects matching ``schema``, or return null.

    On its own, ``from_json`` returns partial results for truncated input and ignores trailing
    content. To detect both, the input is wrapped in an array whose second element must be a
    sentinel. Either error hides or shifts the sentinel, making the result null.
    """
    is_array = isinstance(schema, ArrayType)
    object_schema = schema.elementType if is_array else schema
    extended_schema = StructType(
        [*object_schema, StructField(_END_SENTINEL, BooleanType())]
    )
    sentinel = f'{{"{_END_SENTINEL}":true}}'
    if is_array:
        extended_schema = ArrayType(extended_schema)
        sentinel = f"[{sentinel}]"
    envelope_schema = (
        StructType()
        .add(_END_SENTINEL, ArrayType(extended_schema))
        .add("fault", "string")
    )
    wrapped = F.concat(F.lit(f'{{"{_END_SENTINEL}":['), text, F.lit(f",{sentinel}]}}"))

    def unwrap(envelope: Column) -> Column:
        value, trailer = (F.get(envelope[_END_SENTINEL], index) for index in (0, 1))
        has_sentinel = (F.get(trailer, 0) if is_array else trailer)[_END_SENTINEL]
        return F.when(envelope["fault"].isNull() & has_sentinel, value)

    # The single-element array binds the envelope to a lambda variable, so it is parsed only once.
    return F.transform(
        F.array(F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)), unwrap
    )[0]

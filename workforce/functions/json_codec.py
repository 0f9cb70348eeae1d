"""Candidate messages: encoding rows as JSON objects and decoding messages back into typed rows.

Messages come from a producer that writes a missing value as a bare ``NaN`` token, sometimes sends
Age as a string, and now and then emits something that is not a JSON object at all. Decoding uses
Spark's JSON parser once per message:

* the message is wrapped as ``[message, {"<end key>": "1"}]`` and parsed as an array of records.
  Spark's parser stops after the first complete value, so a message with trailing text
  (``{...}}``) would parse on its own; inside the array that trailing text breaks the array, or
  leaves it without the end record as second element. The first element must be an object.
* every field is read as text. For a text field Spark keeps the raw token of any non-string value,
  and writes a bare ``NaN`` token as ``"NaN"`` with its quotes, which tells it apart from a string
  that happens to read NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce.functions.expressions import round_to_int, strict_date
from workforce.schemas import CANDIDATE_FIELDS

# Key of the record appended after the message; no candidate message uses it.
_END = "#end-of-message"
# Raw token text of a bare NaN (and of the infinities) read into a text field.
NON_FINITE_TOKENS = ('"NaN"', '"Infinity"', '"-Infinity"', '"+Infinity"')

_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in CANDIDATE_FIELDS])
_WRAPPED_SCHEMA = T.ArrayType(T.StructType([*_TEXT_SCHEMA.fields,
                                            T.StructField(_END, T.StringType(), True)]))
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_WHOLE_NUMBER = r"^-?[0-9]+(\.0+)?$"


def _missing_to_null(text: Column) -> Column:
    return F.when(~text.isin(*NON_FINITE_TOKENS), text)


def _wrap(value: Column) -> Column:
    return F.concat(F.lit("["), value, F.lit(f',{{"{_END}":"1"}}]'))


def _is_object(parsed: Column) -> Column:
    first, last = parsed.getItem(0), parsed.getItem(1)
    ok = ((F.size(parsed) == 2) & (last.getField(_END) == "1") & first.isNotNull()
          & first.getField(_END).isNull())
    return F.coalesce(ok, F.lit(False))


def _parse(value: Column) -> Column:
    return F.from_json(_wrap(value), _WRAPPED_SCHEMA, {"allowSingleQuotes": "false"})


def message_is_object(value: Column) -> Column:
    """True when the text is exactly one JSON object, followed by nothing but white space."""
    return _is_object(_parse(value))


def typed_fields(texts: dict[str, Column]) -> dict[str, Column]:
    """The candidate fields with their types, from the texts that Spark's parser gives for them."""
    raw = {f: _missing_to_null(texts[f]) for f in CANDIDATE_FIELDS}
    candidate_id = F.when(raw["CandidateID"].rlike(_WHOLE_NUMBER),
                          raw["CandidateID"].try_cast("decimal(38,0)").try_cast("bigint"))
    age = round_to_int(F.when(raw["Age"].rlike(_NUMBER), raw["Age"].try_cast("double")))
    return raw | {"CandidateID": candidate_id, "Age": age, "ApplicationDate": strict_date(raw["ApplicationDate"]),
                  "InterviewDate": strict_date(raw["InterviewDate"])}


def decode_candidates(messages: DataFrame, value_col: str = "value",
                      keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Decode candidate messages into typed rows with a ``rejected`` flag.

    A message is accepted when it is one JSON object holding a whole-number CandidateID. Text
    fields are decoded (escaped and raw Unicode give the same text); missing, null and NaN give
    NULL. Age is a number or numeric string rounded half away from zero to INT. The two dates
    become DATE when written exactly yyyy-MM-dd. Unknown keys are ignored. Rejected rows carry NULL
    in every decoded column. Columns in ``keep`` are carried through.

    The parse is exploded from an array of one, which keeps it a step of its own: the optimizer would
    otherwise copy it into every field and filter that uses it.
    """
    value = F.col(value_col)
    carried = [c for c in keep if c in messages.columns]
    parsed = messages.select(*carried, F.explode(F.array(_parse(value))).alias("_parsed"))
    parsed = parsed.select(*carried, F.col("_parsed").getItem(0).alias("_fields"),
                           _is_object(F.col("_parsed")).alias("_object"))
    typed = typed_fields({f: F.col("_fields").getField(f) for f in CANDIDATE_FIELDS})
    decoded = parsed.select(*carried, "_object",
                            *[expr.alias(name) for name, expr in typed.items()])
    rejected = ~(F.col("_object") & F.col("CandidateID").isNotNull())
    return decoded.select(*carried, rejected.alias("rejected"),
                          *[F.when(~rejected, F.col(name)).alias(name) for name in typed])


def accepted(decoded: DataFrame) -> DataFrame:
    """Decoded messages that were accepted, without the flag."""
    return decoded.filter(~F.col("rejected")).drop("rejected")


def encode_candidates(candidates: DataFrame, key: str | None = None) -> DataFrame:
    """Encode each candidate row as a UTF-8 JSON object with the nine candidate keys.

    NULL and NaN are written as JSON null and no key is ever omitted. With ``key`` set, the output
    also has ``msg_key``, that column in plain decimal text.
    """
    cols = []
    for name in CANDIDATE_FIELDS:
        col = F.col(name)
        if isinstance(candidates.schema[name].dataType, (T.DoubleType, T.FloatType)):
            col = F.when(~F.isnan(col), col)
        cols.append(col.alias(name))
    value = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    if key:
        return candidates.select(F.col(key).cast("string").alias("msg_key"), value.alias("value"))
    return candidates.select("CandidateID", value.alias("value"))

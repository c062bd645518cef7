"""Fields of messages as a caller declares them: any nested subset, each value in its own type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.json import integer, truth, words_of
from postlens.operators.parse import CORE_SCHEMA, from_message, holds_post


def _members(v: Column, names: list[str]) -> Column:
    """The values of an object under ``names``, as a struct; null where ``v`` is no object."""
    quoted = (name.replace("`", "``") for name in names)
    return F.try_variant_get(v, "$", f"struct<{', '.join(f'`{name}`: variant' for name in quoted)}>")


def typed(v: Column, data_type: T.DataType) -> Column:
    """A JSON value as ``data_type``; null where it is of another type or doesn't fit.

    Integers are not read from strings or fractions, nor strings from numbers. An object
    gives a struct whose fields may be null, an array keeps its elements' places.
    """
    if isinstance(data_type, T.VariantType):
        return v
    if isinstance(data_type, T.StringType):
        return words_of(v)
    if isinstance(data_type, T.BooleanType):
        return truth(v)
    if isinstance(data_type, T.IntegralType):
        return integer(v).try_cast(data_type)
    if isinstance(data_type, T.FractionalType):
        number = F.schema_of_variant(v).rlike("^(BIGINT|DOUBLE|DECIMAL)")
        return F.when(number, F.try_variant_get(v, "$", data_type.simpleString()))
    if isinstance(data_type, T.ArrayType):
        return F.transform(F.try_variant_get(v, "$", "array<variant>"), lambda e: typed(e, data_type.elementType))
    if isinstance(data_type, T.StructType):
        found = _members(v, data_type.names)
        fields = F.transform(F.array(found), lambda o: F.struct(*(typed(o[f.name], f.dataType).alias(f.name) for f in data_type)))
        return F.when(found.isNotNull(), fields[0])
    raise ValueError(f"messages have no values of type {data_type.simpleString()}")


def fields_or_refusal(raw: DataFrame, schema: T.StructType | str) -> DataFrame:
    """The columns of ``raw``, whether each message is ``accepted``, and its ``fields`` by ``schema``."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    # The author decides whether a message is accepted, so it is always read.
    names = dict.fromkeys([*schema.names, "user"])
    leaves = T.StructType([T.StructField(n, T.VariantType()) for n in names] + [CORE_SCHEMA[-1]])
    rows = raw.select("*", F.explode(F.array(from_message(leaves))).alias("_msg"))
    user = F.col("_msg.user")
    well_formed = holds_post(F.col("_msg")) & (user.isNull() | F.is_variant_null(user) | _members(user, ["id"]).isNotNull())
    # Only what this schema refuses is parsed again, by the schema that decides.
    accepted = F.when(well_formed, True).otherwise(holds_post(from_message(CORE_SCHEMA)))
    fields = F.struct(*(typed(F.col("_msg")[f.name], f.dataType).alias(f.name) for f in schema))
    return rows.select(*raw.columns, accepted.alias("accepted"), fields.alias("fields"))


def declared_fields(raw: DataFrame, schema: T.StructType | str) -> DataFrame:
    """The fields of ``schema`` from every accepted message, beside the columns of ``raw``.

    The result has the columns of ``raw`` but for ``value``, and ``fields``, a struct of
    ``schema``. What is declared never changes which messages are accepted. A field that is
    absent, null or of another JSON type gives null. Where an object repeats a key, the
    message stays accepted with null fields.
    """
    return fields_or_refusal(raw, schema).where("accepted").drop("accepted", "value")

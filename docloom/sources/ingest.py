"""Loading raw JSON documents into the typed collection.

Each body is parsed once into Spark's ``VARIANT`` (``try_parse_json``), which
keeps the JSON kind of every value (string, integer, fraction, boolean,
array, object, null). The collection's fields are then typed strictly:

* ``name``, ``sex``, ``bio``: absent, null or a string;
* ``age``: absent, null, an integer, or a string of an optional sign and
  digits (``"28"`` gives 28); a fraction or any other string rejects;
* ``tags``: absent, null or an array of strings.

Other keys (``Name`` included: keys are case-sensitive) are ignored. A body
that is not one JSON object once surrounding white space is ignored is
``malformed``; a body with a value of the wrong kind is ``bad_value``.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docloom.operators.ids import assign_ids
from docloom.sources.tables import materialize

STRING_FIELDS = ("name", "sex", "bio")
INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_DIGITS = r"^[+-]?[0-9]+\z"


def _member(v: Column, key: str) -> Column:
    """The member ``key`` of a JSON object as a VARIANT; SQL null when absent."""
    return F.try_variant_get(v, f"$['{key}']", "variant")


def _kind(x: Column) -> Column:
    return F.schema_of_variant(x)


def _absent_or_null(x: Column) -> Column:
    return x.isNull() | F.is_variant_null(x)


def json_object(body: Column) -> Column:
    """The body as a VARIANT if it is exactly one JSON object, else null.

    The parser stops after the first value, so the body is parsed as the first of two array elements: anything
    that follows the object then breaks the array or adds elements. The second element is a digest of the body, which no
    body can hold itself, so a body that closes the array is found out.
    """
    seal = F.sha2(body, 256)
    v = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), seal, F.lit('"]')))
    alone = (F.size(F.try_variant_get(v, "$", "array<variant>")) == 2) & F.try_variant_get(v, "$[1]", "string").eqNullSafe(seal)
    return F.when(alone & body.rlike(r"^\s*\{[\s\S]*\}\s*\z"), F.try_variant_get(v, "$[0]", "variant"))


def typed_fields(v: Column) -> list[Column]:
    """Columns ``is_object``, ``ok`` and the five typed fields for one JSON object."""
    is_object = v.isNotNull()
    checks = []
    values = {}
    for f in STRING_FIELDS:
        x = _member(v, f)
        checks.append(_absent_or_null(x) | (_kind(x) == "STRING"))
        values[f] = F.when(_kind(x) == "STRING", F.try_variant_get(x, "$", "string"))
    age = _member(v, "age")
    age_text = F.try_variant_get(age, "$", "string")
    age_is_int = _kind(age).isin(*INTEGER_KINDS)
    age_is_digits = (_kind(age) == "STRING") & age_text.rlike(_DIGITS) & age_text.try_cast("bigint").isNotNull()
    checks.append(_absent_or_null(age) | age_is_int | age_is_digits)
    values["age"] = (
        F.when(age_is_int, F.try_variant_get(age, "$", "bigint"))
        .when(age_is_digits, age_text.try_cast("bigint"))
    )
    tags = _member(v, "tags")
    tag_list = F.try_variant_get(tags, "$", "array<string>")
    tags_ok = _kind(tags).isin("ARRAY<STRING>", "ARRAY<VOID>") & ~F.exists(tag_list, lambda t: t.isNull())
    checks.append(_absent_or_null(tags) | tags_ok)
    values["tags"] = F.when(tags_ok, tag_list)
    ok = is_object
    for c in checks:
        ok = ok & F.coalesce(c, F.lit(False))
    return [
        is_object.alias("_is_object"),
        ok.alias("accepted"),
        *[F.when(ok, values[f]).alias(f) for f in ("name", "age", "sex", "bio", "tags")],
    ]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line typed: ``line_id, batch_id, _id, body, accepted, reason`` and the five fields.

    ``reason`` is null for accepted lines, else ``malformed`` or ``bad_value``.
    """
    # The object is a column of its own first, so that it is parsed once for all fields.
    objects = lines.select("line_id", "batch_id", "_id", "body", json_object(F.col("body")).alias("_object"))
    parsed = objects.select("line_id", "batch_id", "_id", "body", *typed_fields(F.col("_object")))
    reason = F.when(~F.col("_is_object"), "malformed").when(~F.col("accepted"), "bad_value")
    return parsed.withColumn("reason", reason).drop("_is_object")


def rejects(lines: DataFrame) -> DataFrame:
    """The lines that cannot be loaded, with their reason, for quarantine."""
    return parse_lines(lines).filter(~F.col("accepted")).select("line_id", "batch_id", "body", "reason")


# Type names of the collection's own fields, whatever values arrive.
COLLECTION_TYPES = {"name": "STRING", "age": "BIGINT", "sex": "STRING", "bio": "STRING", "tags": "ARRAY<STRING>"}


def spark_type_name(variant_schema: Column) -> Column:
    """Map a merged VARIANT schema to the Spark type a loader would store.

    Integers become BIGINT, numbers with a fraction DOUBLE, objects STRUCT
    (keys sorted), and mixed kinds or only-null values STRING. A type stands at the start, after a key's
    colon or in an array; keys stay as they are.
    """
    t = variant_schema
    place, unquoted = r"(^|: |ARRAY<)", r"(?=(?:[^`]*`[^`]*`)*[^`]*\z)"
    end = rf"(?=[,>]|\z){unquoted}"
    t = F.regexp_replace(t, rf"{place}OBJECT<{unquoted}", "$1STRUCT<")
    t = F.regexp_replace(t, rf"{place}DECIMAL\(\d+,\s*0\){end}", "$1BIGINT")
    t = F.regexp_replace(t, rf"{place}DECIMAL\(\d+,\s*\d+\){end}", "$1DOUBLE")
    t = F.regexp_replace(t, rf"{place}(?:INT|SMALLINT|TINYINT){end}", "$1BIGINT")
    t = F.regexp_replace(t, rf"{place}(?:VARIANT|VOID){end}", "$1STRING")
    return t


def infer_schema(lines: DataFrame) -> DataFrame:
    """Merged top-level schema of all object bodies: ``field, type, first_line_id, lines``."""
    objs = lines.select("line_id", json_object(F.col("body")).alias("v")).filter(F.col("v").isNotNull())
    members = objs.select("line_id", F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("field", "value"))
    agg = members.groupBy("field").agg(
        F.schema_of_variant_agg("value").alias("vtype"),
        F.min("line_id").alias("first_line_id"),
        F.count("*").alias("lines"),
    )
    own = F.create_map(*[x for k, t in COLLECTION_TYPES.items() for x in (F.lit(k), F.lit(t))])
    type_name = F.coalesce(F.element_at(own, F.col("field")), spark_type_name(F.col("vtype")))
    return agg.select("field", type_name.alias("type"), "first_line_id", "lines")


def auto_ids(lines: DataFrame, taken: DataFrame) -> DataFrame:
    """``line_id, _id`` for every line without a requested id: generated, stable and unused."""
    idless = lines.filter(F.col("_id").isNull()).select("line_id")
    return assign_ids(idless, "line_id", "line", taken, out_col="_id")


def load(base: DataFrame, parsed: DataFrame, taken: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply accepted lines as whole-body writes in ``line_id`` order.

    Per id the latest line wins (``max_by``, a partial aggregate); a line without an id creates its own document.
    Returns (collection, per-line outcome ``line_id, _id, result`` with
    created, updated or rejected).
    """
    fields = [c for c in base.columns if c != "_id"]
    ok = parsed.filter("accepted")
    gen = auto_ids(ok, taken).withColumnRenamed("_id", "_gen")
    ok = ok.join(gen, "line_id", "left").withColumn("target", F.coalesce(F.col("_id"), F.col("_gen")))
    latest = ok.groupBy("target").agg(F.max_by(F.struct(*fields), "line_id").alias("w"), F.min("line_id").alias("first_line"))
    stored = base.select("_id", F.lit(True).alias("_stored"), *fields)
    j = stored.join(latest.withColumnRenamed("target", "_id"), "_id", "full_outer")
    written = F.col("w").isNotNull()
    coll = j.select("_id", *[F.when(written, F.col("w")[f]).otherwise(F.col(f)).alias(f) for f in fields])
    # The first line of an id that is not stored creates it; joined back on the unique
    # line_id, so an id sent many times never becomes a hot join key.
    created = (
        latest.select(F.col("target").alias("_id"), F.col("first_line").alias("line_id"))
        .join(base.select("_id"), "_id", "left_anti")
        .select("line_id", F.lit("created").alias("result"))
    )
    outcome_ok = ok.select("line_id", F.col("target").alias("_id")).join(created, "line_id", "left").select(
        "line_id", "_id", F.coalesce(F.col("result"), F.lit("updated")).alias("result")
    )
    outcome_bad = parsed.filter(~F.col("accepted")).select("line_id", "_id", F.lit("rejected").alias("result"))
    return coll, outcome_ok.unionByName(outcome_bad)


#: Column metadata that holds the JSON key, which the column's name cannot always be.
JSON_KEY = "docloom.json_key"


def _names_clash(kind: T.DataType) -> bool:
    """Whether a type has an object with keys that differ only by case, which no table can store as columns."""
    if isinstance(kind, T.ArrayType):
        return _names_clash(kind.elementType)
    if isinstance(kind, T.StructType):
        names = {name.lower() for name in kind.names}
        return len(names) < len(kind.names) or any(_names_clash(field.dataType) for field in kind)
    return False


def load_all_fields(base: DataFrame, lines: DataFrame, taken: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Like ``load``, but every further top-level key becomes a typed column; documents without it have null there.

    A first pass over the lines infers the types (``infer_schema``), a second one loads them. Where a key has values of
    several kinds, the column is text, and a value that is no string becomes its JSON text. Names of columns are unequal
    even if case is ignored, so ``Name`` becomes ``Name_2`` next to ``name``; ``as_json`` gives the original keys back.
    An object whose keys differ only by case is kept as a ``VARIANT``.
    """
    known = [(row["field"], row["type"]) for row in infer_schema(lines).orderBy("first_line_id", "field").collect()]
    new = [(key, "VARIANT" if _names_clash(T.DataType.fromDDL(kind)) else kind) for key, kind in known if key not in COLLECTION_TYPES]
    members = F.when(F.col("accepted"), F.try_variant_get(json_object(F.col("body")), "$", "map<string,variant>"))
    values = {f"_new{i}": F.try_variant_get(F.element_at("_members", F.lit(key)), "$", kind) for i, (key, kind) in enumerate(new)}
    wider = base.withColumns({f"_new{i}": F.lit(None).cast(kind) for i, (_, kind) in enumerate(new)})
    parsed = parse_lines(lines).withColumn("_members", members).withColumns(values).drop("_members")
    loaded, outcome = load(wider, materialize(parsed, "parsed-lines"), taken)
    names = {column.lower() for column in base.columns}
    columns = []
    for i, (key, _) in enumerate(new):
        free = (name for n in count(1) if (name := (key or "_") + (f"_{n}" if n > 1 else "")).lower() not in names)
        columns.append(F.col(f"_new{i}").alias(name := next(free), metadata={JSON_KEY: key}))
        names.add(name.lower())
    return loaded.select(*base.columns, *columns), outcome


def as_json(collection: DataFrame) -> Column:
    """A document's fields that are not null, as one JSON object with the keys that they were loaded from."""
    quoted = lambda name: F.col("`" + name.replace("`", "``") + "`")
    fields = [quoted(field.name).alias(field.metadata.get(JSON_KEY, field.name)) for field in collection.schema if field.name != "_id"]
    return F.to_json(F.struct(*fields))

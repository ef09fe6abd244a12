"""Link tool calls in conversations with their results and write them as canonical JSON.

Calls and results meet in a hash join on conversation and call id. Calls of one
turn have no order of their own, but one may take another's result as an
argument: ``{"$result": "<call id>"}`` anywhere in the arguments. A call's
``step`` is the length of the longest such chain before it, so that (turn, step)
orders a conversation topologically. Arguments are checked against the tool's
JSON schema, compiled into column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlens.session import require_checkpoint_root

# Spark's names of variant types for each JSON schema type.
TYPES = {"string": "STRING", "boolean": "BOOLEAN", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*",
         "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID"}
REFERENCE = r'"\$result":"((?:[^"\\]|\\.)*+)"'


# A string, a number or the text between them.
TOKEN = r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'


def canonical_numbers(text: Column) -> Column:
    """JSON text from ``to_json`` with one spelling for equal numbers: digits without exponent or idle zeros.

    Spark keeps numbers that were written with an exponent as doubles, such as ``100.0`` for ``1e2``. Those
    beyond 38 digits stay as they are.
    """
    def spelled(token: Column) -> Column:
        number = token.try_cast("double")
        whole, part = token.try_cast("decimal(38,0)"), token.try_cast("decimal(38,18)")
        plain = F.coalesce(F.when(whole.cast("double") == number, whole.cast("string")),
                           F.when(part.cast("double") == number, F.regexp_replace(part.cast("string"), r"\.?0+$", "")), token)
        return F.when(token.rlike(r"^-?[0-9].*(E|\.0$)"), plain).otherwise(token)

    return F.when(text.rlike(r"[0-9](\.0|E)"),
                  F.array_join(F.transform(F.regexp_extract_all(text, F.lit(TOKEN), 0), spelled), "")).otherwise(text)


def schema_errors(value: Column, schema: dict, path: str = "$") -> list[Column]:
    """One column per check of a JSON schema: a message where ``value`` (a variant) fails it, else null.

    Knows ``type`` (one or a list), ``enum``, ``minimum``, ``maximum``, ``minLength``, ``maxLength``, ``minItems``,
    ``maxItems``, ``items``, ``properties`` and ``required``. Of an array's elements the first error is given. A
    reference to another call's result may stand for a value of any type.
    """
    kind = F.schema_of_variant(value)
    refers = kind.startswith("OBJECT<`$result`") | kind.startswith("OBJECT<$result")
    text, number = F.try_variant_get(value, "$", "string"), F.try_variant_get(value, "$", "double")
    is_number, is_text = kind.rlike(f"^({TYPES['number']})$"), kind == TYPES["string"]
    elements = F.when(kind.startswith("ARRAY"), F.try_variant_get(value, "$", "array<variant>"))
    checks = []
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        fits = refers | kind.rlike("^(" + "|".join(TYPES[t] for t in types) + ")$")
        if "integer" in types:
            fits = fits | (is_number & (number == F.floor(number)))
        checks.append(F.when(value.isNotNull() & ~fits, F.lit(f"{path}: not of type {' or '.join(types)}")))
    if "enum" in schema:
        allowed = [str(v).lower() if isinstance(v, bool) else str(v) for v in schema["enum"]]
        checks.append(F.when(value.isNotNull() & ~refers & ~F.coalesce(text.isin(*allowed), F.lit(False)),
                             F.lit(f"{path}: not an allowed value")))
    for low, high, applies, size, what in (("minimum", "maximum", is_number, number, "value"),
                                           ("minLength", "maxLength", is_text, F.length(text), "length"),
                                           ("minItems", "maxItems", elements.isNotNull(), F.size(elements), "number of elements")):
        if low in schema:
            checks.append(F.when(applies & (size < schema[low]), F.lit(f"{path}: {what} below {schema[low]}")))
        if high in schema:
            checks.append(F.when(applies & (size > schema[high]), F.lit(f"{path}: {what} above {schema[high]}")))
    if schema.get("items"):
        checks.append(F.get(F.flatten(F.transform(elements, lambda x: F.array_compact(F.array(
            F.lit(None).cast("string"), *schema_errors(x, schema["items"], f"{path}[]"))))), F.lit(0)))
    for name, inner in schema.get("properties", {}).items():
        step = "['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"
        part = F.try_variant_get(value, "$" + step, "variant")
        if name in schema.get("required", ()):
            checks.append(F.when(value.isNotNull() & part.isNull(), F.lit(f"{path}.{name}: missing")))
        checks += schema_errors(part, inner, f"{path}.{name}")
    return checks


def _steps(calls: DataFrame) -> DataFrame:
    """Step within the turn of every call that refers to calls of its own turn; null in or behind a circle."""
    keys = ["conv_id", "turn", "call_id"]
    edges = (calls.select(*keys, F.explode(F.array_distinct(F.regexp_extract_all("canonical", F.lit(REFERENCE), 1))).alias("needs")).distinct()
             .join(calls.select("conv_id", "turn", F.col("call_id").alias("needs")), ["conv_id", "turn", "needs"], "left_semi").checkpoint())
    waiting = edges.select(*keys).distinct()
    free = (edges.select("conv_id", "turn", F.col("needs").alias("call_id")).distinct()
            .join(waiting, keys, "left_anti").withColumn("step", F.lit(0)))
    done = free.checkpoint()
    while True:
        known = done.select("conv_id", "turn", F.col("call_id").alias("needs"), F.col("step").alias("before"))
        ready = (edges.join(known, ["conv_id", "turn", "needs"], "left").groupBy(*keys)
                 .agg((F.max("before") + 1).alias("step"), F.count_if(F.col("before").isNull()).alias("open"))
                 .where("open = 0").drop("open").join(done, keys, "left_anti").checkpoint())
        if ready.isEmpty():
            return waiting.join(done, keys, "left").select(*keys, "step")
        done = done.union(ready).checkpoint()


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """Each call with its place, its result, its errors and its canonical JSON.

    ``calls(conv_id, turn, call_id, name, arguments)`` with JSON text in ``arguments``;
    ``results(conv_id, turn, call_id, result)``; ``tools`` has a JSON schema per tool name. Returns ``conv_id, turn,
    step, call_id, name, status, errors, call``. ``call`` has keys in order of their code points at every level, no
    blanks, and one spelling for equal numbers. ``status`` is ``linked`` or ``no result``; results that no call takes are rows too, with ``no call`` or,
    where an earlier result answered the call, ``repeated result``.

    An id may be used again in a later turn: a result answers the latest turn up to its own that calls its id, and
    of several the earliest counts (ties: least in text). Calls that repeat an id within one turn share its result.
    Rows without conversation or call id are kept and link to nothing; empty tables give no rows. Arguments that are null, no JSON or repeat a key
    are an error, and so is an unknown tool or a circle of references (``step`` is then null).
    """
    require_checkpoint_root(calls.sparkSession)
    key = ["conv_id", "call_id"]
    has_key = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    fields = ["turn", "name", "arguments"]
    calls = calls.select(*key, *fields)
    value = F.try_parse_json("arguments")
    calls = calls.withColumn("value", value).withColumn("canonical", F.to_json("value")).checkpoint()
    turns = calls.where(has_key).groupBy(*key).agg(F.array_sort(F.collect_set("turn")).alias("turns"))
    asked = F.array_max(F.filter("turns", lambda t: t <= F.col("turn")))
    given = (results.where(has_key).select(*key, "turn", "result").join(turns.hint("shuffle_hash"), key, "left")
             .select(*key, asked.alias("asked"), F.struct("turn", "result").alias("r")))
    # A result that no call asked for has no turn in ``asked``; all results of one call come together, the earliest first.
    taken = given.groupBy(*key, "asked").agg(F.array_sort(F.collect_list("r")).alias("r")).checkpoint()
    answers = taken.where("asked is not null").select(*key, F.col("asked").alias("turn"), F.col("r")[0].result.alias("result"), F.lit(True).alias("answered"))
    steps = _steps(calls.where(has_key)).withColumn("refers", F.lit(True))
    place = ["conv_id", "turn", "call_id"]
    joined = calls.join(answers.hint("shuffle_hash"), place, "left").join(steps.hint("shuffle_hash"), place, "left")
    circle = F.col("refers").isNotNull() & F.col("step").isNull()
    checks = [F.when(F.col("value").isNull(), F.lit("arguments: no valid JSON")),
              F.when(~F.coalesce(F.col("name").isin(*tools), F.lit(False)), F.lit("name: unknown tool")),
              F.when(circle, F.lit("arguments: circle of references"))]
    for name, schema in tools.items():
        checks += [F.when(F.col("name") == name, c) for c in schema_errors(F.col("value"), schema)]
    call = F.to_json(F.struct(F.col("value").alias("arguments"), F.col("call_id").alias("id"), "name", "result"))
    linked = joined.select(
        "conv_id", "turn", F.when(~circle, F.coalesce("step", F.lit(0))).alias("step"), "call_id", "name",
        F.when(F.col("answered"), "linked").otherwise("no result").alias("status"),
        F.array_compact(F.array(*checks)).alias("errors"), canonical_numbers(call).alias("call"))
    unused = F.when(F.col("asked").isNull(), F.col("r")).otherwise(F.slice("r", 2, F.size("r")))
    status = F.when(F.col("asked").isNull(), "no call").otherwise("repeated result")
    lone = (taken.select(*key, F.explode(unused).alias("x"), status.alias("status")).select(*key, "x.turn", "x.result", "status")
            .union(results.where(~has_key).select(*key, "turn", "result", F.lit("no call"))))
    return linked.union(lone.select(
        "conv_id", "turn", F.lit(0).alias("step"), "call_id", F.lit(None).cast("string").alias("name"), "status",
        F.array().cast("array<string>").alias("errors"), F.to_json(F.struct(F.col("call_id").alias("id"), "result")).alias("call")))

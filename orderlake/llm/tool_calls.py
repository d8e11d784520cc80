"""Linking the tool calls of chat transcripts to their results.

Calls and results meet in a hash join on conversation and identifier. Calls are ordered by
turn and, within a turn, by the calls they wait for; arguments are checked against the
tools' schemas; and each linked call is written as canonical JSON: keys sorted, no spare
white space. Everything is built from Spark's own functions.

Defined results: of calls that repeat an identifier in a conversation the earliest is
linked and the others are reported as repeated; a call without an identifier links to
nothing; arguments that are no JSON object are reported; calls that wait for each other in
a circle, or for a call that is unknown or comes later, get no step. Results without a call
are left out; `orphan_results` lists them.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, functions as F

from orderlake.llm.corpus import staged

# How Spark names the types of JSON values, per type of JSON schema.
JSON_TYPES = {
    "string": "STRING", "boolean": "BOOLEAN", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*",
    "object": "OBJECT<.*", "array": "ARRAY<.*", "null": "VOID",
}
# Keywords that set no condition, and those that are checked.
NOTES = {"title", "description", "default", "examples", "deprecated", "$schema", "$id", "$comment"}
CHECKED = {"type", "enum", "minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum", "minLength", "maxLength",
           "minItems", "maxItems", "items", "properties", "required", "additionalProperties"}
KEY = ["conversation", "call_id"]
# Up to so many links between its calls, a turn is ordered within one row.
ROW_LINKS = 2_000


def _check_keywords(schema: dict) -> None:
    if unknown := set(schema) - NOTES - CHECKED:
        raise ValueError(f"unsupported schema keywords: {', '.join(sorted(unknown))}")
    if not isinstance(schema.get("additionalProperties", False), bool):
        raise ValueError("additionalProperties is supported as true or false only")


def _texts(*items: Column) -> Column:
    return F.array_compact(F.array(*items)).cast("array<string>")


def _equals(value: Column, kind: Column, option: object) -> Column:
    if isinstance(option, (int, float)) and not isinstance(option, bool):
        return kind.rlike(f"^(?:{JSON_TYPES['number']})$") & (F.try_variant_get(value, "$", "double") == float(option))
    return F.to_json(value) == F.to_json(F.parse_json(F.lit(json.dumps(option))))


def _value_problems(value: Column, schema: dict, name: Column) -> Column:
    """What is wrong with one value, which messages call ``name``; a missing value has no problems."""
    _check_keywords(schema)
    kind = F.schema_of_variant(value)
    checks = []

    def check(broken: Column, message: str) -> None:
        checks.append(F.when(broken, F.concat(name, F.lit(f" {message}"))))

    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        if unknown := set(types) - set(JSON_TYPES):
            raise ValueError(f"unknown schema types: {', '.join(sorted(unknown))}")
        check(~kind.rlike(f"^(?:{'|'.join(JSON_TYPES[t] for t in types)})$"), f"is no {' or '.join(types)}")
    if "enum" in schema:
        allowed = F.lit(False)
        for option in schema["enum"]:
            allowed = allowed | _equals(value, kind, option)
        check(~allowed, f"is none of {json.dumps(schema['enum'])}")
    number = F.when(kind.rlike(f"^(?:{JSON_TYPES['number']})$"), F.try_variant_get(value, "$", "double"))
    length = F.length(F.when(kind == "STRING", F.try_variant_get(value, "$", "string")))
    items = F.when(kind.startswith("ARRAY<"), F.try_variant_get(value, "$", "array<variant>"))
    size = F.when(items.isNotNull(), F.size(items))
    for keyword, broken, message in (
            ("minimum", lambda x: number < x, "is below"), ("maximum", lambda x: number > x, "is above"),
            ("exclusiveMinimum", lambda x: number <= x, "is not above"),
            ("exclusiveMaximum", lambda x: number >= x, "is not below"),
            ("minLength", lambda x: length < x, "is shorter than"), ("maxLength", lambda x: length > x, "is longer than"),
            ("minItems", lambda x: size < x, "has fewer items than"), ("maxItems", lambda x: size > x, "has more items than")):
        if keyword in schema:
            check(broken(schema[keyword]), f"{message} {schema[keyword]}")
    found = [_texts(*checks)]
    if "items" in schema:
        found.append(F.flatten(F.transform(items, lambda item, i: _value_problems(
            item, schema["items"], F.concat(name, F.lit("["), i.cast("string"), F.lit("]"))))))
    if schema.keys() & {"properties", "required", "additionalProperties"}:
        found.append(F.when(kind.startswith("OBJECT<"),
                            _object_problems(value, F.json_object_keys(F.to_json(value)), schema, name)))
    return F.concat(*(F.coalesce(part, _texts()) for part in found))


def _object_problems(value: Column, keys: Column, schema: dict, name: Column | None = None) -> Column:
    """Missing, wrong and unexpected fields of an object; without ``name``, of the arguments themselves.

    Fields beside the listed properties are unexpected unless ``additionalProperties`` is true;
    a nested object that lists none may hold any.
    """
    def full(field: Column) -> Column:
        return field if name is None else F.concat(name, F.lit("."), field)

    properties = schema.get("properties", {})
    missing = _texts(*(F.when(~F.coalesce(F.array_contains(keys, field), F.lit(False)),
                              F.concat(F.lit("missing "), full(F.lit(field)))) for field in schema.get("required", ())))
    wrong = [_value_problems(F.try_variant_get(value, f"$['{field}']", "variant"), rule, full(F.lit(field)))
             for field, rule in properties.items()]
    if schema.get("additionalProperties", name is not None and "properties" not in schema):
        return F.concat(missing, *wrong)
    extra = F.transform(F.array_except(keys, F.array(*map(F.lit, properties)).cast("array<string>")),
                        lambda key: F.concat(F.lit("unexpected "), full(key)))
    return F.concat(missing, *wrong, F.coalesce(extra, _texts()))


def argument_problems(tools: dict[str, dict], name: Column, arguments: Column) -> Column:
    """What is wrong with a call's JSON arguments, from the tools' schemas.

    ``tools`` maps a tool's name to its JSON schema. The schemas compile into one expression,
    nested objects and array items included; a keyword that isn't supported raises ValueError.
    """
    parsed = F.try_parse_json(arguments)
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT<"), F.lit(False))
    keys = F.json_object_keys(arguments)
    verdict = F.array(F.lit("unknown tool"))
    for tool, schema in tools.items():
        _check_keywords(schema)
        verdict = F.when(name == tool, _object_problems(parsed, keys, schema)).otherwise(verdict)
    return F.when(is_object, verdict).otherwise(F.array(F.lit("arguments are no JSON object")))


def call_steps(calls: DataFrame) -> DataFrame:
    """Topological step of each call within its turn: (conversation, call_id, step).

    ``calls`` has conversation, call_id, turn and ``waits_for``, an array of call ids. A turn with
    up to ``ROW_LINKS`` open links is ordered within one row. Larger ones are ordered in rounds
    over all rows, each of which settles the calls whose prerequisites are settled.
    """
    turns = calls.select(*KEY, "turn")
    needs = calls.select(*KEY, "turn", F.explode("waits_for").alias("needed"))
    known = turns.select("conversation", F.col("call_id").alias("needed"), F.col("turn").alias("needed_turn"))
    open_needs = staged(needs.join(known, ["conversation", "needed"], "left")
                        .filter(F.col("needed_turn").isNull() | (F.col("needed_turn") >= F.col("turn")))
                        .select(*KEY, "turn", F.when(F.col("needed_turn") == F.col("turn"), F.col("needed")).alias("needed")), "needs")
    settled = staged(turns.select(*KEY).join(open_needs, KEY, "left_anti").withColumn("step", F.lit(0)), "steps")
    links = open_needs.groupBy("conversation", "turn").agg(F.count("*").alias("links"))
    large = links.filter(F.col("links") > ROW_LINKS).select("conversation", "turn")
    settled = settled.unionByName(staged(steps_within_rows(open_needs.join(large, ["conversation", "turn"], "left_anti")), "steps"))
    open_needs = staged(open_needs.join(large, ["conversation", "turn"], "left_semi").drop("turn"), "needs")
    while not open_needs.isEmpty():
        steps = settled.select("conversation", F.col("call_id").alias("needed"), F.col("step").alias("before"))
        ready = staged(open_needs.join(steps, ["conversation", "needed"], "left").groupBy(*KEY)
                       .agg(F.max("before").alias("last"), F.count_if(F.col("before").isNull()).alias("missing"))
                       .filter("missing = 0").select(*KEY, (F.col("last") + 1).alias("step")), "steps")
        if ready.isEmpty():
            break
        settled = settled.unionByName(ready)
        open_needs = staged(open_needs.join(ready, KEY, "left_anti"), "needs")
    return settled


def steps_within_rows(open_needs: DataFrame) -> DataFrame:
    """Steps of the calls that wait, each turn ordered as arrays in one row: (conversation, call_id, step).

    ``open_needs`` has a row for each link: conversation, turn, call_id and the ``needed`` call of
    the same turn, null if it can't come first. A needed call without links of its own has step 0.
    """
    waiting = open_needs.groupBy("conversation", "turn", "call_id").agg(
        F.collect_list("needed").alias("needs"), F.count_if(F.col("needed").isNull()).alias("vain"))
    turns = waiting.groupBy("conversation", "turn").agg(F.collect_list(F.struct("call_id", "needs", "vain")).alias("open"))
    # Where the needed calls stand among the open ones; calls that wait in vain stay without a step like one in a circle.
    waits = F.transform("open", lambda call, at: F.when(call["vain"] > 0, F.array(at + 1)).otherwise(F.filter(
        F.transform(call["needs"], lambda need: F.array_position(F.col("open.call_id"), need).cast("int")), lambda at: at > 0)))

    def settle(state: Column, _: Column) -> Column:
        steps = F.transform(state["waits"], lambda wait: F.when(
            F.exists(wait, lambda at: F.element_at(state["steps"], at) == 0), F.lit(0)).otherwise(
            F.coalesce(F.array_max(F.transform(wait, lambda at: F.element_at(state["steps"], at))), F.lit(0)) + 1))
        return F.when(state["done"], state).otherwise(
            F.struct(state["waits"].alias("waits"), steps.alias("steps"), (steps == state["steps"]).alias("done")))

    start = F.struct(waits.alias("waits"), F.array_repeat(F.lit(0), F.size("open")).alias("steps"), F.lit(False).alias("done"))
    steps = F.aggregate(F.sequence(F.lit(0), F.size("open")), start, settle, lambda state: state["steps"])
    return (turns.select("conversation", F.explode(F.arrays_zip(F.col("open.call_id").alias("call_id"), steps.alias("step"))).alias("call"))
            .select("conversation", "call.call_id", "call.step").filter("step > 0"))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """Every call with its step, its problems and, once linked, its canonical JSON.

    ``calls``: conversation, turn, position, call_id, name, arguments (JSON text), waits_for.
    ``results``: conversation, turn, call_id, content. A result counts from its call's turn on.
    """
    calls = staged(calls.select("conversation", "turn", "position", "call_id", "name", "arguments", "waits_for"), "calls")
    place = F.struct("turn", "position")
    first = calls.filter(F.col("call_id").isNotNull()).groupBy(*KEY).agg(F.min(place).alias("first"))
    steps = call_steps(calls.join(first, KEY).filter(place == F.col("first")).dropDuplicates(KEY))
    answers = results.groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("answer"))
    linked = calls.join(first, KEY, "left").join(steps, KEY, "left").join(answers, KEY, "left")
    repeated = place != F.col("first")
    answered = ~repeated & (F.col("answer.turn") >= F.col("turn"))
    own = F.array_compact(F.array(
        F.when(F.col("call_id").isNull(), F.lit("no identifier")), F.when(repeated, F.lit("repeated identifier")),
        F.when(~F.coalesce(answered, F.lit(False)), F.lit("no result")),
        F.when(~repeated & F.col("step").isNull(), F.lit("waits in vain"))))
    record = F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name",
                                F.col("answer.content").alias("result")))
    return linked.select(
        "conversation", "turn", F.when(~repeated, F.col("step")).alias("step"), "position", "call_id", "name",
        F.concat(own, argument_problems(tools, F.col("name"), F.col("arguments"))).alias("problems"),
        F.when(answered, record).alias("canonical"))


def orphan_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Results whose conversation holds no call with their identifier."""
    return results.join(calls.select(*KEY).distinct(), KEY, "left_anti")

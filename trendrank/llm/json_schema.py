"""Validate JSON values against JSON schemas with built-in expressions, to any depth.

The keywords are those that tool definitions use: ``type``, ``enum``, ``minimum``, ``maximum``,
``required``, ``properties``, ``additionalProperties: false`` and ``items``. Others are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendrank.llm.expressions import count_characters, let


def schema_violations(value: Column, schema: Column) -> Column:
    """What a variant does wrong, as texts like ``wrong_type:$.tags[1]``; none if either is null.

    Values are visited level by level, each together with the part of the schema that governs it.
    """

    def descend(state: Column, _level: Column) -> Column:
        found = F.concat(
            state.found, F.flatten(F.transform(state.nodes, _node_violations))
        )
        return _make_state(F.flatten(F.transform(state.nodes, _children)), found)

    roots = _filter_validatable_nodes(F.array(_make_node(F.lit("$"), value, schema)))
    most_levels = F.coalesce(count_characters(F.to_json(schema), "{"), F.lit(1))
    start = _make_state(roots, F.array().cast("array<string>"))
    return F.aggregate(F.sequence(F.lit(1), most_levels), start, descend).found


def _make_state(nodes: Column, found: Column) -> Column:
    return F.struct(nodes.alias("nodes"), found.alias("found"))


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _filter_validatable_nodes(nodes: Column) -> Column:
    return F.filter(
        nodes, lambda node: node.value.isNotNull() & node.schema.isNotNull()
    )


def _get_schema_keyword(node: Column, name: str, as_type: str) -> Column:
    return F.try_variant_get(node.schema, f"$.{name}", as_type)


def _fields(node: Column) -> Column:
    return F.try_variant_get(node.value, "$", "map<string, variant>")


def _children(node: Column) -> Column:
    def member(field: Column, properties: Column) -> Column:
        return _make_node(
            F.concat_ws(".", node.path, field.key), field.value, properties[field.key]
        )

    def element(item: Column, at: Column) -> Column:
        path = F.format_string("%s[%d]", node.path, at)
        return _make_node(path, item, _get_schema_keyword(node, "items", "variant"))

    members = let(
        _get_schema_keyword(node, "properties", "map<string, variant>"),
        lambda known: F.transform(
            F.map_entries(_fields(node)), lambda field: member(field, known)
        ),
    )
    elements = F.transform(
        F.try_variant_get(node.value, "$", "array<variant>"), element
    )
    return _filter_validatable_nodes(F.coalesce(members, elements, F.array()))


def _infer_json_types(text: Column) -> Column:
    """The schema types that a value has, told from its JSON text."""
    return (
        F.when(text.startswith("{"), F.lit(["object"]))
        .when(text.startswith("["), F.lit(["array"]))
        .when(text.startswith('"'), F.lit(["string"]))
        .when(text.isin("true", "false"), F.lit(["boolean"]))
        .when(text == "null", F.lit(["null"]))
        .when(text.try_cast("double") % 1 == 0, F.lit(["integer", "number"]))
        .otherwise(F.lit(["number"]))
    )


def _node_violations(node: Column) -> Column:
    def of_value(text: Column) -> Column:
        one_type = F.array(_get_schema_keyword(node, "type", "string"))
        types = F.coalesce(_get_schema_keyword(node, "type", "array<string>"), one_type)
        options = F.transform(
            _get_schema_keyword(node, "enum", "array<variant>"),
            lambda one: F.to_json(one),
        )
        number = text.try_cast("double")
        broken = {
            "wrong_type": ~F.arrays_overlap(types, _infer_json_types(text)),
            "not_in_enum": ~F.array_contains(options, text),
            "below_minimum": number < _get_schema_keyword(node, "minimum", "double"),
            "above_maximum": number > _get_schema_keyword(node, "maximum", "double"),
        }
        rules = F.array_compact(
            F.array(*(F.when(test, rule) for rule, test in broken.items()))
        )
        return F.transform(rules, lambda rule: F.concat_ws(":", rule, node.path))

    def of_names(rule: str, names: Column) -> Column:
        listed = F.transform(
            names, lambda name: F.format_string(f"{rule}:%s.%s", node.path, name)
        )
        return F.coalesce(listed, F.array())

    given = F.map_keys(_fields(node))
    known = F.coalesce(
        F.map_keys(_get_schema_keyword(node, "properties", "map<string, variant>")),
        F.array(),
    )
    is_closed = ~_get_schema_keyword(node, "additionalProperties", "boolean")
    return F.concat(
        let(F.to_json(node.value), of_value),
        of_names(
            "missing",
            F.array_except(
                _get_schema_keyword(node, "required", "array<string>"), given
            ),
        ),
        of_names("unexpected", F.when(is_closed, F.array_except(given, known))),
    )

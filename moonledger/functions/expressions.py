"""Small helpers for writing Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def literal(value: str) -> str:
    """Quote a SQL string literal. Also escape ``${...}``, which Spark substitutes even inside quotes."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def identifier(*parts: str) -> str:
    """Quote an optionally qualified identifier so that special characters are not parsed as SQL."""
    quoted = ".".join("`{}`".format(part.replace("`", "``")) for part in parts)
    if "${" in quoted:
        raise ValueError(f"Spark would expand a variable in the name {quoted}")
    return quoted


def is_in(expr: str, values: Iterable[str]) -> str:
    """Build a predicate that tests whether ``expr`` is one of the given strings."""
    literals = ", ".join(map(literal, values))
    return f"({expr} IN ({literals}))" if literals else "false"


def lookup(expr: str, mapping: Mapping[str, str], default: str = "NULL") -> str:
    """Build a CASE expression that looks up ``expr`` in ``mapping``, falling back to the ``default`` expression."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {expr} {cases} ELSE {default} END"


def record(fields: Mapping[str, str]) -> str:
    """Build a struct from named expressions."""
    return "named_struct({})".format(
        ", ".join(f"{literal(name)}, {expr}" for name, expr in fields.items())
    )


def alias_expressions(fields: Mapping[str, str]) -> list[str]:
    """Convert named expressions to aliased arguments for ``selectExpr``."""
    return [f"{expr} AS {name}" for name, expr in fields.items()]


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``.

    Spark does not eliminate common subexpressions inside lambda functions.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def group_array_by(items: str, key: str) -> str:
    """Sort an array of structs and group it into subarrays by ``key``, which must be the first struct field."""
    start_indices = f"""array_compact(transform(sorted_items,
        (item, i) -> IF(i > 0 AND item.{key} <=> sorted_items[i - 1].{key}, NULL, i)))"""
    groups = """transform(starts,
        (start, i) -> slice(sorted_items, start + 1, coalesce(get(starts, i + 1), size(sorted_items)) - start))"""
    return let(
        "sorted_items", f"sort_array({items})", let("starts", start_indices, groups)
    )

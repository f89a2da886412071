"""Prompt templates as column expressions.

``{name}`` is a placeholder; ``{{`` and ``}}`` are literal braces. Values are inserted verbatim and are never
scanned for placeholders. A null value makes the whole prompt null.
"""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_placeholders(template: str) -> list[str]:
    """Return the distinct placeholder names in order of first appearance."""
    names = {}
    for _, name, format_spec, conversion in Formatter().parse(template):
        if name is None:
            continue
        if not name.isidentifier() or format_spec or conversion:
            raise ValueError(
                f"A slot must be a plain name (double a literal brace): {template!r}"
            )
        names[name] = None
    return list(names)


def render(template: str, values: Mapping[str, object] | None = None) -> Column:
    """Fill each placeholder from ``values`` (columns or literals), falling back to the column of the same name."""
    values = values or {}
    bindings = {
        name: F.lit(values[name]) if name in values else F.col(name)
        for name in get_placeholders(template)
    }
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name is not None:
            parts.append(bindings[name].cast("string"))
    return F.concat(*parts)


def split_template(template: Column, placeholder: str) -> Column:
    """Split a template column into an array of literal parts, with a null for each ``placeholder``.

    Stored templates are data, so they are never rejected: any other use of a brace is left unchanged.
    """
    parts = F.regexp_extract_all(
        template, F.lit(r"\{\{|\}\}|\{" + placeholder + r"\}|[^{}]+|[{}]"), 0
    )
    return F.transform(
        parts,
        lambda part: F.when(part == "{{", "{")
        .when(part == "}}", "}")
        .when(part != f"{{{placeholder}}}", part),
    )


def fill_template_parts(parts: Column, value: Column) -> Column:
    """Build a prompt from the output of ``split_template``, substituting ``value`` for each placeholder."""
    filled = F.transform(parts, lambda part: F.coalesce(part, value))
    return F.when(value.isNotNull(), F.array_join(filled, ""))

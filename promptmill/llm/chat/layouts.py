"""Detect the layout of a JSON chat record from its field paths and parse it into ``(role, text)`` turns.

Paths use dots for nested fields and ``[]`` for array elements, as in ``messages[].role``.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.llm.frames import bind, with_struct_fields


@dataclass(frozen=True)
class FixedRoleTurn:
    """A turn with a fixed ``role`` and text read from ``path``.

    Non-empty text at the ``extra`` path is appended after a blank line. An ``optional`` turn is omitted if its
    text is missing or empty.
    """

    role: str
    path: str
    extra: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each field path this source reads to whether it is required."""
        return {self.path: not self.optional} | (
            {self.extra: False} if self.extra else {}
        )

    def turns(self, record: Column) -> Column:
        extras = (
            [F.nullif(_get_variant_string(record, self.extra), F.lit(""))]
            if self.extra
            else []
        )
        turns = F.array(
            _build_turn(
                F.lit(self.role),
                F.concat_ws("\n\n", _get_variant_string(record, self.path), *extras),
            )
        )
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageTurns:
    """Turns with an explicit role field: one per element of the array at ``each``, or one per record if unset."""

    role_path: str
    text_path: str
    each: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> dict[str, bool]:
        """Map each field path this source reads to whether it is required."""
        prefix = f"{self.each}[]." if self.each else ""
        return {prefix + self.role_path: True, prefix + self.text_path: True}

    def turns(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            role = _get_variant_string(message, self.role_path)
            role_cases = (
                F.when(role == alias, canonical)
                for alias, canonical in self.role_names.items()
            )
            return _build_turn(
                F.coalesce(*role_cases, role),
                _get_variant_string(message, self.text_path),
            )

        return F.transform(
            (
                _get_variant_array(record, f"$.{self.each}")
                if self.each
                else F.array(record)
            ),
            parse_message,
        )


@dataclass(frozen=True)
class Layout:
    """Maps a record schema to turns. Matching records may also contain ``ignored`` paths that other layouts read."""

    name: str
    sources: Sequence[FixedRoleTurn | MessageTurns]
    ignored: Sequence[str] = ()

    def shapes(self) -> Iterator[frozenset[str]]:
        """Yield every set of field paths that matches this layout."""
        paths = dict.fromkeys(self.ignored, False)
        for source in self.sources:
            paths |= source.paths()
        optional = [path for path, required in paths.items() if not required]
        for n_absent in range(len(optional) + 1):
            yield from (
                frozenset(paths).difference(absent)
                for absent in combinations(optional, n_absent)
            )


_SYSTEM_TURN = FixedRoleTurn("system", "system", optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

LAYOUTS = (
    Layout("message", [MessageTurns("role", "text")]),
    Layout("content_message", [MessageTurns("role", "content")]),
    Layout(
        "message_list",
        [_SYSTEM_TURN, MessageTurns("role", "content", "messages")],
        ["prompt"],
    ),
    Layout(
        "speaker_list",
        [_SYSTEM_TURN, MessageTurns("from", "value", "conversations", _ROLE_ALIASES)],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", "instruction", "input"),
            FixedRoleTurn("assistant", "output"),
        ],
        ["text"],
    ),
    Layout(
        "instruction_context",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", "instruction", "context"),
            FixedRoleTurn("assistant", "response"),
        ],
    ),
    Layout(
        "prompt_completion",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", "prompt"),
            FixedRoleTurn("assistant", "completion"),
        ],
    ),
    Layout(
        "prompt_response",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", "prompt"),
            FixedRoleTurn("assistant", "response"),
        ],
    ),
    Layout(
        "question_answer",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", "question", "context"),
            FixedRoleTurn("assistant", "answer"),
        ],
    ),
)


def normalize_turns(
    records: DataFrame, record_col: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add each JSON record's schema ``fingerprint``, matching ``layout`` and parsed ``turns``, without a shuffle.

    The fingerprint is a hash of the record's sorted field paths, excluding paths not declared by any layout, so
    metadata and field order do not affect it. Null fields count as present and are read as empty. Records with
    null or malformed JSON or an unknown schema are kept, with a null layout and no turns.
    """
    layout_names = _index_layouts_by_paths(layouts)
    known_paths = sorted(frozenset().union(*layout_names))
    max_depth = 1 + max(path.count(".") for path in known_paths)
    layout_by_fingerprint = F.map_from_arrays(
        F.array(
            *(
                F.xxhash64(F.lit("\n".join(sorted(path_set))))
                for path_set in layout_names
            )
        ),
        F.lit(list(layout_names.values())),
    )

    def normalize_record(record: Column) -> Column:
        def apply_layout(fingerprint: Column) -> Column:
            layout_name = F.try_element_at(layout_by_fingerprint, fingerprint)
            layout_cases = (
                F.when(
                    layout_name == layout.name,
                    F.concat(*(source.turns(record) for source in layout.sources)),
                )
                for layout in layouts
            )
            turns = F.coalesce(*layout_cases, F.array())
            return F.struct(
                fingerprint.alias("fingerprint"),
                layout_name.alias("layout"),
                turns.alias("turns"),
            )

        paths = F.filter(
            extract_field_paths(record, max_depth), lambda path: path.isin(known_paths)
        )
        return bind(F.xxhash64(F.array_join(F.sort_array(paths), "\n")), apply_layout)

    return with_struct_fields(
        records, bind(F.try_parse_json(record_col), normalize_record)
    )


def extract_field_paths(record: Column, max_depth: int) -> Column:
    """Return the distinct field paths of a variant, up to ``max_depth`` levels deep."""

    def get_entry_paths(entry: Column) -> Column:
        key, value = entry["key"], entry["value"]
        if max_depth == 1:
            return F.array(key)
        element_paths = F.flatten(
            F.transform(
                _get_variant_array(value, "$"),
                lambda element: extract_field_paths(element, max_depth - 1),
            )
        )
        return F.concat(
            F.array(key),
            F.transform(
                extract_field_paths(value, max_depth - 1),
                lambda path: F.concat(key, F.lit("."), path),
            ),
            F.transform(
                F.array_distinct(element_paths),
                lambda path: F.concat(key, F.lit("[]."), path),
            ),
        )

    entries = F.map_entries(F.try_variant_get(record, "$", "map<string,variant>"))
    return F.coalesce(F.flatten(F.transform(entries, get_entry_paths)), F.array())


def to_json_record(*columns: Column | str) -> Column:
    """Serialize columns to a JSON record, preserving null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _index_layouts_by_paths(layouts: Sequence[Layout]) -> dict[frozenset[str], str]:
    layout_names = {}
    for layout in layouts:
        for path_set in layout.shapes():
            if layout_names.setdefault(path_set, layout.name) != layout.name:
                raise ValueError(
                    f"Layouts {layout_names[path_set]} and {layout.name} both claim the paths {sorted(path_set)}"
                )
    return layout_names


def _get_variant_string(record: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(record, f"$.{path}", "string"), F.lit(""))


def _get_variant_array(record: Column, path: str) -> Column:
    return F.coalesce(
        F.try_variant_get(record, path, "array<variant>"),
        F.array().cast("array<variant>"),
    )


def _build_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))

"""Find split points in a large JSON document without loading all of it in any one task.

The document is read in blocks that start at an opening brace. A block's *skeleton* is its text with self-contained
values collapsed: a container that opens and closes within the block becomes ``null``, and a run of array elements
becomes a *gap placeholder*, ``[element count, offset of the following comma]``. Concatenated, the skeletons form a
small valid document with the same outer structure as the original, in which each placeholder marks a split point.
"""

import json
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np

_QUOTE, _COMMA, _BRACE = b'",{'
_IS_STRUCTURAL_CHAR = np.isin(np.arange(256), list(b'",:{}[]'))
_DEPTH_DELTA = np.isin(np.arange(256), list(b"{[")).astype(np.int8) - np.isin(
    np.arange(256), list(b"}]")
)


@dataclass(frozen=True)
class SplitPoint:
    """A split at the comma at byte ``offset``.

    Appending ``closing`` to the text before the split and prepending ``opening`` to the text after it makes both valid
    JSON. The text after it starts with the array element at ``position``, or with the rest of that element if ``inner``
    is true.
    """

    offset: int
    position: int = 0
    opening: str = ""
    closing: str = ""
    inner: bool = False


def count_quotes(block: bytes) -> int:
    """Count the unescaped double quotes, which open or close a string."""
    return _mask_escapes(block).count(_QUOTE)


def skeleton(block: bytes, start: int, in_string: bool) -> bytes:
    """Build the skeleton of the block at byte ``start``. ``in_string`` is true if it begins inside a string literal."""
    byte_values = np.frombuffer(_mask_escapes(block) + b"{", np.uint8)
    offsets = np.flatnonzero(_IS_STRUCTURAL_CHAR[byte_values])
    is_quote = byte_values[offsets] == _QUOTE
    offsets = offsets[((np.cumsum(is_quote) + in_string) % 2 == 0) & ~is_quote]
    next_tokens = np.append(byte_values[offsets[1:]], 0)
    offsets = offsets[offsets < len(block)]
    tokens = byte_values[offsets]

    # Text is inside a complete container if and only if the nesting depth is lower somewhere both before and after it.
    depth = np.concatenate([[0], np.cumsum(_DEPTH_DELTA[tokens])])
    is_outer = depth == np.maximum(
        np.minimum.accumulate(depth), np.minimum.accumulate(depth[::-1])[::-1]
    )
    open_offsets, close_offsets = (
        offsets[is_outer[:-1] & ~is_outer[1:]],
        offsets[~is_outer[:-1] & is_outer[1:]] + 1,
    )
    is_outer_token = is_outer[:-1] & is_outer[1:]

    commas = np.flatnonzero(is_outer_token & (tokens == _COMMA))
    commas_before_object = np.flatnonzero(next_tokens[commas] == _BRACE)
    container_ids = np.cumsum(is_outer_token & (_DEPTH_DELTA[tokens] != 0))[
        commas[commas_before_object]
    ]
    gaps = []
    for container_id in np.unique(container_ids):
        first, last = commas_before_object[container_ids == container_id][[0, -1]]
        begin, end = offsets[commas[[first, last]]]
        gaps.append((begin, end, b",[%d,%d]" % (last - first, start + end)))
        outside_gap = (open_offsets < begin) | (open_offsets > end)
        open_offsets, close_offsets = (
            open_offsets[outside_gap],
            close_offsets[outside_gap],
        )

    parts, cursor = [], 0
    for begin, end, placeholder in sorted(
        [
            *gaps,
            *[(begin, end, b"null") for begin, end in zip(open_offsets, close_offsets)],
        ]
    ):
        parts += [block[cursor:begin], placeholder]
        cursor = end
    return b"".join([*parts, block[cursor:]])


def find_split_points(
    document: dict, array_field: str, keys: Collection[str], whole_bytes: int
) -> Iterator[SplitPoint]:
    """Yield the split points of ``array_field`` in order, given a document's parsed skeleton.

    The document's top-level scalar fields are repeated on both sides of a split. If ``keys`` is given, an element
    larger than ``whole_bytes`` is also split, within its nested arrays of objects that have an ``id``. Both sides
    then repeat the ``keys`` of every object enclosing the split.
    """
    split_point = _enter_array(
        _enter_member(SplitPoint(0), document, array_field, document.keys())
    )
    for element in document[array_field]:
        if _is_gap_placeholder(element):
            split_point = replace(
                split_point,
                offset=element[1],
                position=split_point.position + element[0],
            )
            yield split_point
            continue
        nested_splits = (
            list(_find_nested_split_points(element, split_point, keys)) if keys else []
        )
        if (
            nested_splits
            and nested_splits[-1].offset - nested_splits[0].offset > whole_bytes
        ):
            yield from nested_splits
        split_point = replace(split_point, position=split_point.position + 1)


def _mask_escapes(block: bytes) -> bytes:
    return block.replace(b"\\\\", b"__").replace(b'\\"', b"__")


def _is_gap_placeholder(value: object) -> bool:
    """Check whether ``value`` is a gap placeholder.

    A real two-integer array contains no brace, so it never spans blocks and is collapsed before reaching this check.
    """
    return isinstance(value, list) and [type(item) for item in value] == [int, int]


def _find_nested_split_points(
    value: object, parent: SplitPoint, keys: Collection[str]
) -> Iterator[SplitPoint]:
    if isinstance(value, dict):
        for name, member in value.items():
            if isinstance(member, dict | list):
                yield from _find_nested_split_points(
                    member, _enter_member(parent, value, name, keys), keys
                )
    elif isinstance(value, list) and all(
        item.get("id") is not None for item in value if isinstance(item, dict)
    ):
        for item in value:
            if _is_gap_placeholder(item):
                yield replace(_enter_array(parent), offset=item[1], inner=True)
            elif isinstance(item, dict):
                yield from _find_nested_split_points(item, _enter_array(parent), keys)


def _enter_array(parent: SplitPoint) -> SplitPoint:
    return replace(parent, opening=parent.opening + "[", closing="]" + parent.closing)


def _enter_member(
    parent: SplitPoint, members: dict, name: str, keys: Collection[str]
) -> SplitPoint:
    """Descend into the member ``name``. Each side of the split gets only the other side's keys, to avoid duplicates."""

    def serialize_key_fields(names: list[str]) -> list[str]:
        scalar_keys = [
            key
            for key in names
            if key in keys and isinstance(members[key], str | int | float)
        ]
        return [f"{json.dumps(key)}:{json.dumps(members[key])}" for key in scalar_keys]

    names = list(members)
    index = names.index(name)
    opening = ",".join([*serialize_key_fields(names[:index]), json.dumps(name) + ":"])
    closing = ",".join(["", *serialize_key_fields(names[index + 1 :])])
    return replace(
        parent,
        opening=f"{parent.opening}{{{opening}",
        closing=f"{closing}}}{parent.closing}",
    )

"""Pure-Python reference implementation of release merging, used to verify the Spark jobs."""


def is_array_with_ids(value):
    """Return whether the value is an array of objects that all have an ``id``."""
    return isinstance(value, list) and all(
        isinstance(item, dict) and "id" in item for item in value
    )


def merge_by_id(base, update, union_lists=False):
    """Deep-merge objects by key and array elements by ID. Overwrite the rest, or union lists if ``union_lists``."""
    if isinstance(base, dict) and isinstance(update, dict):
        return base | {
            name: merge_by_id(base.get(name), value, union_lists)
            for name, value in update.items()
        }
    if is_array_with_ids(base) and is_array_with_ids(update):
        elements_by_id = {}
        for element in base + update:
            elements_by_id[element["id"]] = merge_by_id(
                elements_by_id.get(element["id"]), element, union_lists
            )
        return list(elements_by_id.values())
    if union_lists and isinstance(base, list) and isinstance(update, list):
        return sorted({*base, *update})
    return update


def in_id_order(value):
    """Return the value with every array of objects with IDs recursively sorted by ID."""
    if isinstance(value, dict):
        return {name: in_id_order(child) for name, child in value.items()}
    return (
        sorted(map(in_id_order, value), key=lambda element: element["id"])
        if is_array_with_ids(value)
        else value
    )


def flatten_fields(value, path=(), ids=()):
    """Flatten a nested value into a dict of leaves, keyed by field path and the IDs of enclosing array elements."""
    if isinstance(value, dict):
        return {
            key: leaf
            for name in value
            for key, leaf in flatten_fields(value[name], (*path, name), ids).items()
        }
    if is_array_with_ids(value):
        return {
            key: leaf
            for item in value
            for key, leaf in flatten_fields(item, path, (*ids, item["id"])).items()
        }
    return {("/".join(path), ids): value}

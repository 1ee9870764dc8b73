"""Simplify map layers while keeping the shared borders of adjacent polygons aligned."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenderloom.operators.borders import simplify_shared_borders
from tenderloom.storage import materialize, scratch_scope, store


def write_simplified_layer(
    layer: DataFrame, key_columns: Sequence[str], tolerance: float, path: str
) -> DataFrame:
    """Write any layer to a new table, adding ``simplified`` and ``kept`` columns alongside ``polygons``."""
    with scratch_scope(layer.sparkSession):
        return store(
            simplify_shared_borders(
                materialize(layer, "layer"), key_columns, tolerance
            ),
            path,
        )

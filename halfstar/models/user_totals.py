"""Per-user aggregates for user effects, computed and consumed within each user's block."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from halfstar.operators import kernels
from halfstar.operators.blocks import UserBlocks

_USER_TOTALS_SCHEMA = "user_n long, user_first_ts long, user_excess array<double>"


@dataclass(frozen=True)
class UserTotals:
    """Computes ``user_n``, ``user_first_ts`` and ``user_excess`` per user without shuffling them.

    ``blocks`` must contain all users and exactly one resident item table. Its rows must be valid
    ratings; evaluation rows, flagged ``judged``, are excluded from the sums. ``user_excess`` is the
    sum of ``rating - mu - b_i`` for each ``b_i`` that ``item_effects`` returns for a block's
    partition of the item table.
    """

    blocks: UserBlocks
    mu: float | None
    item_effects: Callable[[pa.Table], Iterable[np.ndarray]]

    def table(self) -> DataFrame:
        """Return one row per user with at least one training rating."""
        return self._stream(
            ["user_id", "user_n", "user_first_ts", "user_excess"], "users"
        )

    def attached(self, columns: Sequence[str], only_judged: bool = False) -> DataFrame:
        """Return ``columns`` from the warm rows joined with their item and user totals.

        For an evaluation row, ``user_first_ts`` is computed from that user's evaluation rows.
        """
        return self._stream(
            list(dict.fromkeys(columns)), "judged" if only_judged else "rows"
        )

    def _stream(self, columns: list[str], of: str) -> DataFrame:
        (items,) = self.blocks.resident
        fields = [
            *self.blocks.rows.schema,
            *items.schema,
            *StructType.fromDDL(_USER_TOTALS_SCHEMA),
        ]
        column_types = {field.name: field.dataType for field in fields}
        block_fn = partial(
            kernels.user_totals,
            mu=self.mu,
            item_effects=self.item_effects,
            columns=columns,
            of=of,
        )
        schema = StructType([StructField(name, column_types[name]) for name in columns])
        return self.blocks.stream(block_fn, schema)

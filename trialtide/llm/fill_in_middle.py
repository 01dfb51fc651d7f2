"""The fill-in-the-middle (FIM) transformation (Bavarian et al. 2022) and its exact inverse.

Each text is split at unit boundaries and its middle is moved to the end. A unit is a run of ASCII
letters or any other single code point. Units are never materialized: a Fenwick tree counts the
units and code points that start in each fixed-size block of UTF-8 bytes. A tree search finds the
block containing a split point, and only that block is scanned. No shuffle is required.
"""

from dataclasses import dataclass
from itertools import chain, permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    lit,
    sha2,
    struct,
    substr,
    substring_index,
    when,
)

from trialtide.functions.logic import ColumnOrName, as_column, fill_missing, first_match
from trialtide.functions.text import contains_any
from trialtide.llm.fenwick import FenwickTree
from trialtide.llm.runtime import add_fields, prepare_workers, slice_by_bytes
from trialtide.llm.text_arrays import byte_view

BLOCK_BYTES = 128

_UNITS, _CODE_POINTS = 0, 1
_SPLIT_FIELDS = ("n_units", "prefix_chars", "middle_chars")
_PART_ORDERS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class InfillConfig:
    """The percentage of texts to transform, the suffix-first share of those, and the sentinels.

    Sentinels must not overlap, or one could appear by accident where a part meets another sentinel.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        sentinels = self.marks.values()
        is_nested = any(left in right for left, right in permutations(sentinels, 2))
        has_overlap = any(
            left.endswith(right[:size])
            for left, right in product(sentinels, sentinels)
            for size in range(1, len(right))
        )
        if is_nested or has_overlap:
            raise ValueError(f"The marks {list(sentinels)} overlap")

    @property
    def marks(self) -> dict[str, str]:
        """The sentinel that precedes each part, keyed by part name."""
        return {"prefix": self.prefix, "suffix": self.suffix, "middle": self.middle}


class UnitIndex:
    """An index of unit and code point start positions in concatenated texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, block_bytes: int) -> None:
        is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_letter[:-1] & is_letter[1:]
        continues_word[offsets] = False
        # Add a start past the last byte so a split at the end of the last text maps to a block too.
        starts = np.zeros((2, (len(data) // block_bytes + 1) * block_bytes), bool)
        starts[:, : len(data)] = data & np.uint8(0xC0) != 0x80
        starts[:, len(data)] = True
        starts[_UNITS, : len(data) + 1] &= ~continues_word
        self._blocks = starts.reshape(2, -1, block_bytes)
        self._places = np.arange(block_bytes)
        self._tree = FenwickTree(np.count_nonzero(self._blocks, axis=2).T)

    def counts_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Count the units and code points that start before each byte offset."""
        blocks, local_offsets = np.divmod(byte_offsets, len(self._places))
        local_starts = self._blocks[:, blocks] & (self._places < local_offsets[:, None])
        return self._tree.before(blocks) + local_starts.sum(axis=2).T

    def code_points_before(self, units: np.ndarray) -> np.ndarray:
        """Count the code points before each 0-based unit index."""
        blocks, sums = self._tree.descend(_UNITS, units)
        cumulative_units = sums[:, _UNITS, None] + self._blocks[_UNITS, blocks].cumsum(
            axis=1
        )
        local_starts = self._blocks[_CODE_POINTS, blocks] & (
            cumulative_units <= units[:, None]
        )
        return sums[:, _CODE_POINTS] + local_starts.sum(axis=1)


def find_split_points(
    texts: pa.Array, draws: np.ndarray, block_bytes: int = BLOCK_BYTES
) -> pa.StructArray:
    """Return each text's `n_units` and its prefix and middle lengths in code points.

    Each text has two random draws; `draw % (n_units + 1)` is the number of units before a split.
    """
    data, offsets = byte_view(texts)
    index = UnitIndex(data, offsets, block_bytes)
    counts_before = index.counts_before(offsets)
    n_units = np.diff(counts_before[:, _UNITS])
    splits = counts_before[:-1, _UNITS, None] + np.sort(
        draws % (n_units[:, None] + 1), axis=1
    )
    first, second = index.code_points_before(splits.ravel()).reshape(-1, 2).T
    sizes = n_units, first - counts_before[:-1, _CODE_POINTS], second - first
    return pa.StructArray.from_arrays(sizes, _SPLIT_FIELDS)


def _find_batch_split_points(
    texts: pa.Array, first: pa.Array, second: pa.Array
) -> pa.Array:
    draws = np.column_stack((first, second))
    results = []
    offset = 0
    for chunk in slice_by_bytes(texts):
        results.append(find_split_points(chunk, draws[offset : offset + len(chunk)]))
        offset += len(chunk)
    return pa.concat_arrays(results)


def _hash_random_draws(key: Column, seed: int) -> list[Column]:
    digest = sha2(concat(lit(f"{seed}:"), fill_missing(key.cast("string"), "")), 256)
    return [conv(digest.substr(1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    docs: DataFrame,
    config: InfillConfig = InfillConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `n_units`, `form`, `prefix_chars`, `middle_chars` and the transformed text, `output`.

    `form` is the part order, 'psm' or 'spm', or 'plain' for unchanged text, where both lengths are
    null. Split points and form come from a hash of the seed and id, so they are deterministic
    across reruns, task retries and duplicate rows. A null id is hashed as an empty string.

    Null text is treated as empty. Texts that are empty or contain a sentinel stay plain. Equal
    split points give an empty middle. Texts are never truncated. Added columns overwrite existing
    ones of the same name, and other columns pass through. Empty input produces empty output.
    """
    prepare_workers(docs.sparkSession)
    text = fill_missing(text_column, "")
    first_draw, second_draw, fim_draw, order_draw = _hash_random_draws(
        col(id_column), config.seed
    )
    split_udf = arrow_udf(
        _find_batch_split_points, ", ".join(f"{name} long" for name in _SPLIT_FIELDS)
    )
    splits = split_udf(text, first_draw, second_draw)
    n_prefix = splits["prefix_chars"].cast("int")
    n_middle = splits["middle_chars"].cast("int")
    parts = {
        "prefix": F.left(text, n_prefix),
        "middle": substr(text, n_prefix + 1, n_middle),
        "suffix": substr(text, n_prefix + n_middle + 1),
    }

    def concat_parts(form: str) -> Column:
        marked_parts = (
            (lit(config.marks[name]), parts[name]) for name in _PART_ORDERS[form]
        )
        return concat(*chain.from_iterable(marked_parts))

    is_plain = (fim_draw % 100 >= config.percent) | (text == "")
    is_plain |= contains_any(text, config.marks.values())
    is_suffix_first = order_draw % 100 < config.suffix_first_percent
    transformed = when(is_suffix_first, concat_parts("spm")).otherwise(
        concat_parts("psm")
    )
    new_fields = struct(
        splits["n_units"].alias("n_units"),
        first_match({"plain": is_plain, "spm": is_suffix_first}, "psm").alias("form"),
        *(when(~is_plain, splits[name]).alias(name) for name in _SPLIT_FIELDS[1:]),
        when(is_plain, text).otherwise(transformed).alias("output"),
    )
    return add_fields(docs, new_fields)


def restore(
    output: ColumnOrName, form: ColumnOrName, config: InfillConfig = InfillConfig()
) -> Column:
    """Invert `fill_in_middle`, recovering the exact original text from `output` and `form`."""
    output, sentinels = as_column(output), config.marks

    def reassemble(order: tuple[str, ...]) -> Column:
        parts = {name: substring_index(output, sentinels[name], -1) for name in order}
        for name, next_name in zip(order, order[1:]):
            parts[name] = substring_index(parts[name], sentinels[next_name], 1)
        return concat(parts["prefix"], parts["middle"], parts["suffix"])

    cases = (
        when(as_column(form) == name, reassemble(order))
        for name, order in _PART_ORDERS.items()
    )
    return coalesce(*cases, output)

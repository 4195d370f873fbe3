"""Reproduce scikit-learn's ``train_test_split`` exactly, without holding the file list in memory.

That function holds out the first k slots of ``RandomState(seed).permutation(n)``. The permutation is a
Fisher-Yates shuffle: for each step i from n-1 down to 1, slot i is swapped with a random slot j <= i.

Steps below k only reorder the held-out slots and can be ignored. Among the rest, a slot's final value comes
from the last step that drew it, which is the smallest such i. That value is whatever slot i held at the time,
and the same rule applies recursively. Each slot thus starts a short chain that ends at the original index
of its value. A single aggregation finds all edges, and only the chains of the test slots are traversed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixledger.operators.graphs import walk_to_root
from pixledger.operators.splits import (
    DEFAULT_SPLIT,
    SplitSpec,
    assign_slices,
    slice_sizes,
)
from pixledger.session import get_fan_out_tasks

STEPS_PER_CHUNK = 1_000_000

_CHUNK_SCHEMA = (
    "files BIGINT, first_step BIGINT, last_step BIGINT, words BINARY, next_word INT"
)
_DRAW_SCHEMA = "files BIGINT, step BIGINT, slot BIGINT"


def _draw_swap_slots(
    rng: np.random.RandomState, first_step: int, last_step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw a swap slot for each step from ``first_step`` down to ``last_step``, consuming ``rng`` as a shuffle does."""
    steps = np.arange(first_step, last_step - 1, -1, dtype=np.int64)
    return steps, rng.randint(0, steps + 1, dtype=np.int64)


def _generate_chunk_states(
    seed: int, chunk_steps: int, lists: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Advance the RNG and yield its state at the start of each chunk. This is the only sequential stage."""
    for batch in lists:
        for num_files, num_test_files in batch.itertuples(index=False):
            rng = np.random.RandomState(seed)
            for first_step in range(num_files - 1, num_test_files - 1, -chunk_steps):
                last_step = max(first_step - chunk_steps + 1, num_test_files)
                _, state_words, state_pos, *_ = rng.get_state()
                yield pd.DataFrame(
                    [
                        (
                            num_files,
                            first_step,
                            last_step,
                            state_words.tobytes(),
                            state_pos,
                        )
                    ]
                )
                _draw_swap_slots(rng, first_step, last_step)


def _generate_chunk_draws(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rng = np.random.RandomState()
    for batch in chunks:
        for (
            num_files,
            first_step,
            last_step,
            state_words,
            state_pos,
        ) in batch.itertuples(index=False):
            rng.set_state(("MT19937", np.frombuffer(state_words, np.uint32), state_pos))
            steps, slots = _draw_swap_slots(rng, first_step, last_step)
            yield pd.DataFrame({"files": num_files, "step": steps, "slot": slots})


def _get_swapped_indexes(
    lists: DataFrame, spec: SplitSpec, chunk_steps: int
) -> DataFrame:
    """Return every ``index`` swapped into or out of the test slots, for each ``files, test_files`` pair."""
    num_tasks = get_fan_out_tasks(lists.sparkSession)
    chunks = lists.repartition(num_tasks, "files").mapInPandas(
        partial(_generate_chunk_states, spec.seed, chunk_steps), _CHUNK_SCHEMA
    )
    draws = chunks.repartition(num_tasks, "files", "first_step").mapInPandas(
        _generate_chunk_draws, _DRAW_SCHEMA
    )
    last_draws = (
        draws.where("slot < step")
        .groupBy("files", "slot")
        .agg(F.min("step").alias("step"))
    )
    edges = last_draws.select(
        F.struct("files", "slot").alias("node"),
        F.struct("files", F.col("step").alias("slot")).alias("parent"),
    )
    held_out = walk_to_root(
        edges, F.col("node.slot") < spec.test_files(F.col("node.files"))
    )
    return held_out.select(
        "node.files", F.explode(F.array("node.slot", "root.slot")).alias("index")
    )


def permutation_split(
    images: DataFrame,
    spec: SplitSpec = DEFAULT_SPLIT,
    order: str = "file_path",
    chunk_steps: int = STEPS_PER_CHUNK,
) -> DataFrame:
    """Assign images to splits, matching ``train_test_split(slice, test_size=..., random_state=seed)`` per slice.

    The result depends on input order. Files are sorted by name unless ``order`` names a
    column holding each file's position in a recorded directory listing.
    """
    sliced = assign_slices(
        images.select(*dict.fromkeys(["file_path", "class", order])), spec, order
    )
    indexed = sliced.withColumn("index", F.col("position") - F.col("files_before") - 1)
    distinct_sizes = slice_sizes(images, spec).select("files", "test_files").distinct()
    swapped = _get_swapped_indexes(distinct_sizes, spec, chunk_steps).withColumn(
        "exchanged", F.lit(True)
    )

    is_test = (F.col("index") < spec.test_files(F.col("files"))) != F.col(
        "exchanged"
    ).isNotNull()
    split = F.when(is_test, "test").when(~is_test, "train")
    joined = indexed.join(swapped, ["files", "index"], "left")
    return joined.select(
        "file_path", "class", "position", "slice", split.alias("split")
    )

"""Training rows for trees, binned to one byte per input and cached in blocks on the executors."""

import pickle
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    struct,
)

from courtline.ml.trees import (
    GROW,
    ROLES,
    make_bin_lookup,
    compute_bin_edges,
    input_arrays,
)
from courtline.operators.splits import uniform_hash

# As in MLlib, the edges of the bins come from about this many rows. All rows are then binned.
SPLIT_SAMPLE_ROWS = 10_000
UNUSED_ROLE = len(ROLES)
FIRST_INPUT_INDEX = 4
# A task holds several partitions, as long as their rows' widths add up to no more bytes than this.
WIDTH_PER_TASK = 512
# Blocks are bytes already. Stored in serialized form, each pass would unpack and copy them again.
BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


@dataclass(frozen=True)
class TrainingSubset:
    """The rows that some fits grow on: their total and largest weight, and each input's cuts."""

    weight: float
    heaviest: float
    cuts: Sequence[np.ndarray]


@dataclass(frozen=True)
class BinnedDataset:
    """One block per partition and subset, with the bins, labels and weights of each role."""

    blocks: RDD
    subsets: Sequence[TrainingSubset]
    bins: int
    partitions: int


@contextmanager
def binned_examples(
    rows: DataFrame,
    inputs: Sequence[str],
    label: Column,
    weight: Column,
    roles: Sequence[Column],
    *,
    bins: int,
    order: Sequence[str],
    partitions: int,
) -> Iterator[BinnedDataset]:
    """Bin the rows for several subsets, each given as a row's role there, or null outside it.

    Blocks are laid out by ``order`` alone, which makes a seeded fit repeatable on any cluster,
    whatever order the rows arrive in, and after an executor is lost.
    """
    all_roles = array(
        *(coalesce(role, lit(UNUSED_ROLE)).cast("byte") for role in roles)
    )
    table = rows.select(
        struct(*order).alias("key"),
        label.alias("label"),
        weight.alias("weight"),
        # Behind a generator, dozens of conditions are not copied into each filter on the roles.
        explode(array(all_roles)).alias("roles"),
        *(
            expr(f"double(`{name}`) AS input_{place}")
            for place, name in enumerate(inputs)
        ),
    )
    subsets = _measure_subsets(table, len(roles), bins)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    waves = ceil(
        partitions / cores / max(1, WIDTH_PER_TASK // (len(roles) * len(inputs)))
    )
    laid_out = (
        _binned(table, subsets)
        .withColumn("number", pmod(F.hash("key"), lit(partitions)))
        .repartitionById(min(partitions, cores * waves), "number")
        .sortWithinPartitions("number", "key")
    )
    blocks = _blocks(laid_out.drop("key"), len(roles)).persist(BLOCK_STORAGE_LEVEL)
    try:
        blocks.count()
        yield BinnedDataset(blocks, subsets, bins, partitions)
    finally:
        blocks.unpersist()


def _measure_subsets(table: DataFrame, count: int, bins: int) -> list[TrainingSubset]:
    totals = dict(
        table.select("weight", posexplode("roles"))
        .filter(f"col = {GROW}")
        .groupBy("pos")
        .agg(expr("struct(count(*), sum(weight), max(weight))"))
        .collect()
    )
    totals = [totals.get(index, (1, 0, 0)) for index in range(count)]
    sampled = [
        (col("roles")[index] == GROW) & (col("share") < SPLIT_SAMPLE_ROWS / size)
        for index, (size, _, _) in enumerate(totals)
    ]
    sample = (
        table.withColumn("share", uniform_hash(["key"]))
        .withColumn("sampled", array(*sampled))
        .filter("array_contains(sampled, true)")
        .toArrow()
        .sort_by("share")
    )
    columns = input_arrays(sample.select(table.columns[FIRST_INPUT_INDEX:]).columns)
    members = np.asarray(sample["sampled"].combine_chunks().flatten()).reshape(
        -1, count
    )
    weights = sample["weight"].to_numpy()
    return [
        TrainingSubset(
            weight,
            heaviest,
            [compute_bin_edges(column[own], weights[own], bins) for column in columns],
        )
        for (_, weight, heaviest), own in zip(totals, members.T)
    ]


def _binned(table: DataFrame, subsets: Sequence[TrainingSubset]) -> DataFrame:
    """Replace roles and inputs by ``codes``: per subset, a byte for the role and for each bin."""
    cuts = [subset.cuts for subset in subsets]
    kept = ["key", "label", "weight"]

    def bin_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scales = []
        for of_input in zip(*cuts):
            edges = np.unique(np.concatenate([*of_input, [np.inf]]))
            coarse = [np.searchsorted(own, edges).astype(np.uint8) for own in of_input]
            scales.append((make_bin_lookup(edges[:-1]), coarse))
        for batch in batches:
            size = batch.num_rows
            columns = input_arrays(batch.columns[FIRST_INPUT_INDEX:])
            codes = np.empty((len(cuts), 1 + len(columns), size), np.uint8)
            codes[:, 0] = batch["roles"].flatten().to_numpy().reshape(size, -1).T
            for place, (column, (find, coarse)) in enumerate(zip(columns, scales)):
                fine = find(column)
                for of_subset, own in zip(codes, coarse):
                    of_subset[1 + place] = own.take(fine)
            data = pa.py_buffer(codes.transpose(2, 0, 1).copy())
            packed = pa.Array.from_buffers(
                pa.binary(codes.size // size), size, [None, data]
            )
            yield batch.select(kept).append_column("codes", packed.cast(pa.binary()))

    return table.mapInArrow(
        bin_task, table.selectExpr(*kept, "binary(null) AS codes").schema
    )


def _blocks(binned: DataFrame, subsets: int) -> RDD:
    """Pack rows that are sorted by their partition's ``number``."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts, sizes = np.unique(
                batch["number"], return_index=True, return_counts=True
            )
            yield from map(batch.slice, starts, sizes)

    def pack(
        number: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pieces = {subset: [[] for _ in ROLES] for subset in range(subsets)}
        for batch in batches:
            codes = np.frombuffer(b"".join(np.asarray(batch["codes"])), np.uint8)
            labels = batch["label"].to_numpy()
            weights = batch["weight"].to_numpy()
            for subset, own in enumerate(
                codes.reshape(len(batch), subsets, -1).swapaxes(0, 1)
            ):
                for role, of_role in zip(ROLES, pieces[subset]):
                    (members,) = (own[:, 0] == role).nonzero()
                    of_role.append(
                        (own[members, 1:].T.copy(), labels[members], weights[members])
                    )
        for subset in range(subsets):
            block = {"subset": subset, "number": number, "margins": {}}
            for role, of_role in zip(ROLES, pieces.pop(subset)):
                block[role] = tuple(
                    np.concatenate(arrays, axis=-1) for arrays in zip(*of_role)
                )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, own in groupby(runs(batches), lambda run: run["number"][0].as_py()):
            yield from pack(number, own)

    return binned.mapInArrow(pack_task, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )

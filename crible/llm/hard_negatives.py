"""Hard negatives: rows of another label that score just below an anchor's positives.

An anchor is compared with all rows, tile by tile.  Its best rows of the same label
are its positives, and each positive opens a window of scores, from some share of
its own score up to that score.  The windows overlap, but their upper limits cut
the scores into disjoint slots.  Every tile keeps the best rows of each slot only.
What a window holds is then found by merging the slots from its upper limit down.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crible.session import materialize

#: Rows and anchors that one task compares at most, about.
TILE_ROWS, TILE_ANCHORS = 65_536, 16_384
#: Scores held at once while a tile is compared.
STEP_SCORES = 1 << 22
#: Up to here, sums of products are exact as floating-point numbers.
EXACT = 1 << 53

_FOUND = "anchor_id long, slot int, other_id long, score long"


def usable_rows(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector``: rows that take part, with components ``floor(scale * x)``, one row per id."""
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (embeddings.select(embeddings["vec_id"].cast("long").alias("vec_id"), embeddings["label"].alias("label"),
                              embeddings["embedding"].alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~broken)
            .select("vec_id", "label", vector.alias("vector")))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.*")


def tiles(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every anchor beside every row with a vector of its length: ``tile`` and the columns of both.

    Rows and anchors are dealt to chunks, and each chunk of rows meets each of the
    anchors, so a task holds a bounded number of both.
    """
    parallel = rows.sparkSession.sparkContext.defaultParallelism
    n_rows, n_anchors = rows.count(), anchors.count()
    down = max(parallel, -(-n_rows // TILE_ROWS))
    across = max(1, -(-n_anchors // TILE_ANCHORS))

    def dealt(df: DataFrame, own: int, others: int, tile) -> DataFrame:
        chunk = F.pmod(F.xxhash64("vec_id"), F.lit(own))
        return df.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).withColumn(
            "tile", F.struct(F.size("vector").alias("size"), tile(chunk, F.col("other")).alias("at"))).drop("other")

    below = dealt(rows, down, across, lambda chunk, other: chunk * across + other)
    above = dealt(anchors, across, down, lambda chunk, other: other * across + chunk)
    if "uppers" not in anchors.columns:
        above = above.withColumn("uppers", F.array().cast("array<long>"))
    return below.select("tile", "vec_id", "label", "vector", F.lit(None).cast("array<long>").alias("uppers")).unionByName(
        above.select("tile", "vec_id", "label", "vector", "uppers"))


def _vectors(table: pa.Table) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point where it loses nothing, as it is much faster."""
    largest = float(np.abs(anchors, dtype=np.float64).max(initial=0)) * float(np.abs(rows, dtype=np.float64).max(initial=0))
    if largest * rows.shape[1] < EXACT:
        return (anchors.astype(np.float64) @ rows.astype(np.float64).T).astype(np.int64)
    return anchors @ rows.T


def _best(scores: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """Positions of the ``keep`` highest scores, ties by smaller id."""
    at = np.arange(len(scores))
    if len(scores) > keep:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - keep)[len(scores) - keep])
    return at[np.lexsort((ids[at], -scores[at]))[:keep]]


def best_in_tiles(rows: DataFrame, anchors: DataFrame, keep: int) -> DataFrame:
    """``anchor_id, slot, other_id, score``: what each tile has to offer to its anchors.

    For plain anchors these are the best rows of the same label, in slot 0.  Anchors
    with ``uppers``, descending scores, get the best rows of other labels in each slot:
    slot i holds scores up to ``uppers[i]`` but above ``uppers[i + 1]``.
    """
    mining = "uppers" in anchors.columns

    def compare(table: pa.Table) -> pa.Table:
        asks = pa.compute.is_valid(table.column("uppers"))
        rows, anchors = table.filter(pa.compute.invert(asks)), table.filter(asks)
        found = [[], [], [], []]
        if rows.num_rows and anchors.num_rows:
            ids, labels, vectors = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), _vectors(rows)
            asking = zip(anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy(), anchors.column("uppers"))
            own, step = _vectors(anchors), max(1, STEP_SCORES // rows.num_rows)
            for at in range(0, anchors.num_rows, step):
                for scores, (anchor, label, uppers) in zip(_scores(own[at:at + step], vectors), asking):
                    if mining:
                        uppers = -np.array(uppers.as_py())
                        taken = np.flatnonzero((labels != label) & (scores <= -uppers[0]))
                        slots = np.searchsorted(uppers, -scores[taken], "right") - 1
                    else:
                        taken = np.flatnonzero((labels == label) & (ids != anchor))
                        slots = np.zeros(len(taken), np.int64)
                    for slot in np.unique(slots):
                        held = taken[slots == slot]
                        best = held[_best(scores[held], ids[held], keep)]
                        for column, values in zip(found, (anchor, slot, ids[best], scores[best])):
                            column.append(np.broadcast_to(values, len(best)))
        anchor, slot, other, score = (np.concatenate(c).astype(np.int64) if c else np.zeros(0, np.int64) for c in found)
        return pa.table({"anchor_id": anchor, "slot": slot.astype(np.int32), "other_id": other, "score": score})

    return tiles(rows, anchors).groupBy("tile").applyInArrow(compare, _FOUND)


def _ranked(df: DataFrame, by: list[str], keep: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "other_id")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
         lowest_percent: int = 80, scale: int = 256) -> DataFrame:
    """The hardest negatives of every anchor and positive.

    ``embeddings`` has ``vec_id, embedding, label``; ``is_anchor`` is a condition on
    ``vec_id`` and ``label``.  A score is the inner product of two vectors whose
    components are ``floor(scale * x)``, so it is exact; it must fit into 64 bits.  An anchor's positives are the
    ``positives`` best other rows of its label.  For each, the ``negatives`` best rows of
    other labels are returned whose score is at least ``lowest_percent`` of the
    positive's and no higher than it: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``, ranks from 1.

    Higher scores come first, ties by smaller id.  Rows with a NULL id, label, vector
    or component, or one that is no finite number, take no part; of rows that share an
    id the one with the smallest label and vector counts.  Only vectors of one length
    are compared.  A positive that scores below zero has no window, and an anchor
    without positives no row; an empty table gives no rows.
    """
    rows = materialize(usable_rows(embeddings, scale))
    anchors = rows.where(is_anchor)
    chosen = materialize(_ranked(best_in_tiles(rows, anchors, positives), ["anchor_id"], positives)
                         .select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"),
                                 (F.col("rank") - 1).alias("window")))
    uppers = chosen.groupBy("anchor_id").agg(F.sort_array(F.collect_list("positive_score"), asc=False).alias("uppers"))
    asking = anchors.join(uppers, anchors["vec_id"] == uppers["anchor_id"]).select("vec_id", "label", "vector", "uppers")
    slots = _ranked(best_in_tiles(rows, asking, negatives), ["anchor_id", "slot"], negatives).drop("rank")
    # A window holds its own slot and all below it; its lower limit cuts the end off.
    merged = _ranked(slots.withColumn("window", F.explode(F.sequence(F.lit(0), "slot"))), ["anchor_id", "window"], negatives)
    return (merged.join(chosen, ["anchor_id", "window"])
            .where(F.col("score").cast("decimal(38,0)") * 100 >= F.col("positive_score").cast("decimal(38,0)") * lowest_percent)
            .select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))

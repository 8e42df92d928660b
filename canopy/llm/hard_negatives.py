"""Hard negatives for contrastive training, found by segment summaries.

For an anchor and each of its best matches of the same label (its positives),
hard negatives are the rows of other labels that score high against the anchor,
but clearly lower than the positive: nearer ones may be wrongly labelled.

Vectors are cut into segments, and each segment is stored with its mean and its
deviation. Over one segment, the product of two vectors is the product of their
means, plus or minus at most the product of their deviations. Summed over the
segments this bounds a score from both sides. Pairs that the bounds can't decide
are looked at in finer segments, and only what is left is scored exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.session import materialize, ship_package

SCALE = 256
#: Every so many ids one is an anchor.
ANCHOR_EVERY = 100
POSITIVES = 5
NEGATIVES = 10
#: A negative's score in hundredths of the positive's.
LEAST_SHARE, MOST_SHARE = 30, 90
#: Segments of a vector, from coarse to fine.
SEGMENTS = (1, 4, 16)
BLOCK_ROWS = 8192
#: Anchors that are sent to a block of vectors together, and that it looks at in one step.
GROUP_ANCHORS = 512
STEP_ANCHORS = 64
#: Share of pairs left from which one matrix product is cheaper than pair by pair.
DENSE = 0.1


@dataclass
class Block:
    """Vectors of one length by id, with the summaries of their segments.

    ``goals`` has the positives of anchors: their ids and scores, a column for each.
    """

    rows: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    summaries: list[tuple[np.ndarray, np.ndarray]]
    goals: tuple[np.ndarray, np.ndarray] | None = None

    def part(self, at: slice) -> Block:
        goals = self.goals and tuple(g[at] for g in self.goals)
        return Block(self.rows[at], self.ids[at], self.labels[at], self.vectors[at],
                     [(m[at], d[at]) for m, d in self.summaries], goals)


def summarize(vectors: np.ndarray, pieces: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of every segment, each times the root of the segment's length."""
    starts = np.unique(np.linspace(0, vectors.shape[1], pieces + 1).astype(int)[:-1])
    sizes = np.diff(np.append(starts, vectors.shape[1]))
    mean = np.add.reduceat(vectors, starts, axis=1) / sizes
    apart = vectors - np.repeat(mean, sizes, axis=1)
    return ((mean * np.sqrt(sizes)).astype(np.float32),
            np.sqrt(np.add.reduceat(apart * apart, starts, axis=1)).astype(np.float32))


def _small(vectors: np.ndarray) -> np.ndarray:
    """The same numbers in half the bytes where that is exact."""
    half = vectors.astype(np.float32)
    return half if (half == vectors).all() else vectors


def best_in_ranges(block: Block, asked: Block, alike: bool, low: np.ndarray, high: np.ndarray,
                   most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` highest scores of ``block`` within each range of each anchor.

    ``low`` and ``high`` have a row for each anchor and a column for each range.
    ``alike`` asks for rows of the anchor's label, else for all others; an anchor
    never finds itself. Returns anchors, ranges, rows of the block and scores.
    """
    fits = ((asked.labels[:, None] == block.labels) == alike) & (asked.rows[:, None] != block.rows)
    own, other = asked.vectors.astype(np.float64), block.vectors.astype(np.float64)
    # Scores are whole numbers; the rest covers the rounding of stored summaries.
    slack = 0.5 + 1e-6 * np.sqrt((own * own).sum(axis=1).max() * (other * other).sum(axis=1).max())
    floor = low.astype(np.float64)
    for (mean, spread), (own_mean, own_spread) in zip(block.summaries, asked.summaries):
        middle, reach = own_mean @ mean.T, own_spread @ spread.T + slack
        least, greatest = middle - reach, middle + reach
        wanted = np.zeros_like(fits)
        for r in range(floor.shape[1]):
            inside = fits & (least >= low[:, r, None]) & (greatest <= high[:, r, None])
            if most <= inside.sum(axis=1).max(initial=0):
                sure = np.partition(np.where(inside, least, -np.inf), -most, axis=1)[:, -most]
                floor[:, r] = np.maximum(floor[:, r], sure)
            wanted |= (greatest >= floor[:, r, None]) & (least <= high[:, r, None])
        fits &= wanted
    scores = np.full(fits.shape, -np.inf)
    if fits.mean() > DENSE:
        scores[fits] = (own @ other.T)[fits]
    else:
        anchor, row = np.nonzero(fits)
        scores[anchor, row] = np.einsum("ij,ij->i", own[anchor], other[row])
    found = []
    for r in range(floor.shape[1]):
        inside = np.where((scores >= low[:, r, None]) & (scores <= high[:, r, None]), scores, -np.inf)
        last = np.partition(inside, -most, axis=1)[:, -most, None] if most < inside.shape[1] else -np.inf
        anchor, row = np.nonzero((inside >= last) & (inside > -np.inf))
        score = inside[anchor, row]
        order = np.lexsort((row, -score, anchor))  # rows are in the order of ids
        anchor, row, score = anchor[order], row[order], score[order]
        kept = np.arange(len(anchor)) - np.searchsorted(anchor, anchor) < most
        found.append((anchor[kept], np.full(kept.sum(), r), row[kept], score[kept]))
    return tuple(map(np.concatenate, zip(*found)))


def _whole(vectors: DataFrame) -> DataFrame:
    """row, vec_id, label and the vector in whole numbers, for rows that take part."""
    value = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
            .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
                    F.col("label").cast("long").alias("label"), value.alias("vector")))


def _blocks(rows: DataFrame, number: int) -> DataFrame:
    """``rows`` dealt into ``number`` blocks: width, part and the pickled ``Block``.

    Where there is a column ``goals``, it holds the anchor's positives."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        batches = list(batches)
        if not sum(b.num_rows for b in batches):
            return
        table = pa.Table.from_batches(batches).sort_by([("vec_id", "ascending"), ("row", "ascending")]).combine_chunks()
        row, ids, label = (table.column(c).to_numpy() for c in ("row", "vec_id", "label"))
        listed = table.column("vector").combine_chunks()
        width = listed.value_lengths().to_numpy()
        goals = table.column("goals").to_pylist() if "goals" in table.column_names else None
        for size in np.unique(width):
            at = np.flatnonzero(width == size)
            vectors = listed.take(pa.array(at)).flatten().to_numpy().reshape(len(at), size)
            block = Block(row[at], ids[at], label[at], _small(vectors), [summarize(vectors, s) for s in SEGMENTS])
            if goals:
                block.goals = tuple(np.array([[g[k] for g in goals[i]] + [-1] * (POSITIVES - len(goals[i])) for i in at])
                                    for k in ("vec_id", "score"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(size)]), pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([pickle.dumps(block)], pa.binary())],
                names=["width", "part", "packed"])

    return materialize(rows.repartition(number).mapInArrow(pack, "width long, part long, packed binary"))


def _search(blocks: DataFrame, n_blocks: int, anchors: DataFrame, n_groups: int, alike: bool, most: int) -> DataFrame:
    """The best rows of each block for every anchor: anchor, place of the positive, row found and score.

    Each pair of a block and a group of anchors is a row of its own, so neither
    a label nor a source of vectors decides which task does the work."""
    meetings = n_blocks * n_groups
    left = (blocks.select("width", F.col("part").alias("block"), "packed", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("group"))
            .repartition(meetings, "width", "block", "group"))
    right = (anchors.select("width", F.col("part").alias("group"), F.col("packed").alias("asked"),
                            F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
             .repartition(meetings, "width", "block", "group"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, asked in zip(*(c.to_pylist() for c in batch.columns)):
                block, everyone = pickle.loads(packed), pickle.loads(asked)
                for start in range(0, len(everyone.ids), STEP_ANCHORS):
                    some = everyone.part(slice(start, start + STEP_ANCHORS))
                    goal, score = some.goals or (np.zeros((len(some.ids), 1), int), np.zeros((len(some.ids), 1), int))
                    low, high = np.full(goal.shape, -np.inf), np.full(goal.shape, np.inf)
                    if some.goals:
                        # Whole numbers between the two shares; none where the positive's score is below 0 or missing.
                        low, high = -(-LEAST_SHARE * score // 100), MOST_SHARE * score // 100
                    anchor, place, row, found = best_in_ranges(block, some, alike, low, high, most)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v.astype(np.int64)) for v in (some.rows[anchor], some.ids[anchor], place, goal[anchor, place], score[anchor, place],
                                                                block.ids[row], found)], names=FOUND)

    joined = left.join(right, ["width", "block", "group"]).select("packed", "asked")
    best = joined.mapInArrow(meet, ", ".join(f"{c} long" for c in FOUND))
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


FOUND = ["anchor", "anchor_id", "place", "positive_id", "positive_score", "vec_id", "score"]


def mine(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    ``vectors`` has vec_id, label and embedding. Every row whose id is divisible
    by ``ANCHOR_EVERY`` is an anchor against all other rows. Its positives are
    the ``POSITIVES`` best rows of its label; for each, the ``NEGATIVES`` best
    rows of other labels within the two shares of its score are returned:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Scores are inner products of whole numbers, ties go to smaller ids. Rows
    repeated with one id count as different rows. Rows without an id or label
    and vectors that are null, empty or hold a null or non-finite number take no
    part. Vectors match only those of the same length. An anchor without
    positives or negatives has no row, and an empty table gives none.
    """
    ship_package(vectors.sparkSession)
    whole = materialize(_whole(vectors))
    is_anchor = F.col("vec_id") % ANCHOR_EVERY == 0
    total, asked = whole.agg(F.count("*"), F.count_if(is_anchor)).first()
    n_blocks, n_groups = max(1, -(-total // BLOCK_ROWS)), max(1, -(-asked // GROUP_ANCHORS))
    blocks = _blocks(whole, n_blocks)
    anchors = whole.where(is_anchor)
    positives = _search(blocks, n_blocks, _blocks(anchors, n_groups), n_groups, True, POSITIVES)
    # At most POSITIVES entries for each anchor.
    goals = positives.groupBy(F.col("anchor").alias("row")).agg(F.collect_list(F.struct("vec_id", "score")).alias("goals"))
    found = _search(blocks, n_blocks, _blocks(anchors.join(goals, "row"), n_groups), n_groups, False, NEGATIVES)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                        F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

"""Near duplicates by SimHash fingerprints.

A fingerprint is embedded as the bit counts of its 32 two-bit segments. The
Manhattan distance of two embeddings is never more than the number of bits in
which their fingerprints differ, so fingerprints within ``MOST_BITS`` bits have
embeddings within that distance. The segments form ``BLOCKS`` blocks; embeddings
that near can differ in ``MOST_BITS`` blocks at most and agree in the others.
The grid has a cell for each choice of ``BLOCKS - MOST_BITS`` blocks and the
counts in them, and near fingerprints meet in a cell. There the Manhattan
distance sorts out most pairs and the fingerprints decide on the rest.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from canopy.llm.components import connected_components
from canopy.llm.rows import annotate, words
from canopy.session import materialize

SHINGLE_WORDS = 4
MOST_BITS = 4
BLOCKS = 7
_SEED = 42
_LOW = 0x5555555555555555


def fingerprint(text: str | None) -> int:
    """The 64 majority bits of the hashes of the text's word shingles, signed.

    Letters A to Z count as lower case. Texts of fewer words than a shingle
    have one shingle of all their words; texts without words have 0.
    """
    said = [w.lower() for w in words(text)]
    if not said:
        return 0
    joined = b" ".join(said)
    ends = np.cumsum(np.fromiter(map(len, said), np.int64, len(said)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(SHINGLE_WORDS, len(said)) - 1:]
    hashes = np.array([xxh64_intdigest(joined[a:b], _SEED) for a, b in zip(starts.tolist(), last.tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def _mask(block: int) -> int:
    """The bits of the embedding that hold a block's segments, as a signed long."""
    bits = sum(3 << 2 * s for s in range(32) if s * BLOCKS // 32 == block)
    return bits - (1 << 64) if bits >> 63 else bits


def segment_counts(value: Column) -> Column:
    """Bit counts of the 32 two-bit segments, each in its segment's place."""
    high = F.shiftrightunsigned(value, 1)
    both = high.bitwiseAND(value).bitwiseAND(F.lit(_LOW))
    return F.shiftleft(both, 1).bitwiseOR(high.bitwiseXOR(value).bitwiseAND(F.lit(_LOW)))


def manhattan(difference: Column) -> Column:
    """Distance of two embeddings, given the exclusive or of them."""
    high = F.shiftrightunsigned(difference, 1)
    return (F.bit_count(difference.bitwiseAND(F.lit(_LOW)))
            + 2 * F.bit_count(high.bitwiseAND(F.bitwise_not(difference)).bitwiseAND(F.lit(_LOW))))


def near_pairs(prints: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of distinct values of ``fingerprint`` at most
    ``MOST_BITS`` bits apart, each once.

    Every pair is found: two embeddings that near agree in at least
    ``BLOCKS - MOST_BITS`` blocks. A pair that meets in several cells is taken
    from the cell of the first blocks in which it agrees.
    """
    agree = BLOCKS - MOST_BITS
    cells = [F.struct(F.lit(sum(1 << b for b in chosen)).alias("blocks"), F.lit((2 << chosen[-1]) - 1).alias("upto"),
                      segment_counts(F.col("fingerprint")).bitwiseAND(F.lit(sum(_mask(b) for b in chosen))).alias("cell"))
             for chosen in combinations(range(BLOCKS), agree)]
    placed = prints.select("fingerprint", F.explode(F.array(*cells)).alias("at"))
    left = placed.select("at.blocks", "at.cell", "at.upto", F.col("fingerprint").alias("a"))
    right = placed.select("at.blocks", "at.cell", F.col("fingerprint").alias("b"))
    apart = segment_counts(F.col("a")).bitwiseXOR(segment_counts(F.col("b")))
    same = [F.when(apart.bitwiseAND(F.lit(_mask(b))) == 0, F.lit(1 << b)).otherwise(F.lit(0)) for b in range(BLOCKS)]
    return (left.join(right, ["blocks", "cell"])
            .where((F.col("a") < F.col("b")) & (manhattan(apart) <= MOST_BITS)
                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS)
                   & (sum(same[1:], same[0]).bitwiseAND(F.col("upto")) == F.col("blocks")))
            .select("a", "b"))


_PRINT = T.StructType([T.StructField("fingerprint", T.LongType())])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between fingerprints, equal ones included; null where every id in reach is
    null. Null texts and texts without words have fingerprint 0 and are linked
    like any other. Rows with equal fingerprints are reduced to one before
    pairs are sought, so copies cost nothing there.
    """
    printed = materialize(annotate(docs, ["doc_id"], ["text"], lambda texts: [[fingerprint(t) for t in texts]], _PRINT)
                          .select("row.doc_id", "fingerprint"))
    distinct = materialize(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    # Nodes sort by their smallest id, so the smallest node of a component names it.
    node = F.struct(F.col("least").isNull().alias("no_id"), "least", "fingerprint")
    nodes = distinct.select("fingerprint", node.alias("node"))
    links = near_pairs(distinct)
    for end in ("a", "b"):
        other = "b" if end == "a" else "a"
        links = links.join(nodes, F.col(end) == F.col("fingerprint")).select(F.col("node").alias(end), other)
    found = (nodes.join(connected_components(links), "node", "left")
             .select("fingerprint", F.coalesce("component", "node")["least"].alias("component_id")))
    return printed.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest
    id stays, and of rows with that same id the one with the smallest text.

    Rows without an id can't be told apart and all stay.
    """
    groups = near_duplicates(docs.where(F.col("doc_id").isNotNull()))
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    once = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(docs.where(F.col("doc_id").isNull()))

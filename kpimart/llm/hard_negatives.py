"""Hard negatives: for an anchor and a similar example of its label, the nearest examples of other labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

#: Vectors are compared in cells of so many rows and queries.
CELL_ROWS, CELL_QUERIES = 1 << 16, 1 << 12
#: Rows and queries whose bounds are held at once.
STEP_ROWS, STEP_QUERIES = 1 << 11, 1 << 9
#: Segments of a vector, coarse first, whose means and deviations bound a score before it is computed.
SEGMENTS = (4, 16)
#: Pairs are refined one by one when the coarse bounds leave at most this share of a block.
FEW = 0.02
#: Whole numbers up to here are exact as floats.
EXACT = 2.0**53

_FOUND = "anchor_id long, positive_id long, found_id long, score long"


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, both times the root of its length.

    The product of two vectors' means, summed over the segments, misses their inner
    product by at most the product of their deviations.
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = np.stack([p.mean(1) for p in parts], 1)
    deviations = np.stack([p.std(1) for p in parts], 1)
    root = np.sqrt([p.shape[1] for p in parts])
    return means * root, deviations * root


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of floats; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


class _Best:
    """The best finds of each query so far: highest score first, then lowest id."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.query, self.ids, self.scores = (np.empty(0, np.int64) for _ in range(3))
        self.worst = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids, scores = (np.concatenate(p) for p in ((self.query, query), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.most
        self.query, self.ids, self.scores = query[kept], ids[order][kept], scores[order][kept]
        last = place == self.most - 1
        self.worst[query[last]] = scores[order][last]


def _compare(queries: pa.Table, rows: pa.Table, same_label: bool, most: int) -> pa.Table:
    """The best `most` rows of a cell for each of its queries, by score, within the query's bounds and labels."""
    width = max((int(pc.max(pc.list_value_length(t["vector"])).as_py() or 0) for t in (queries, rows)), default=0)
    asked, given = _matrix(queries["vector"], max(width, 1)), _matrix(rows["vector"], max(width, 1))
    if width * np.abs(asked).max(initial=0) * np.abs(given).max(initial=0) >= EXACT:
        raise ValueError("vector components are too large for exact scores")
    anchors, labels, low, high = (queries[c].to_numpy() for c in ("anchor_id", "label", "low", "high"))
    ids, row_labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    bounds = [(summaries(asked, s), summaries(given, s)) for s in SEGMENTS]
    best = _Best(len(asked), most)
    slack = 1e-9 * (1 + width * np.abs(asked).max(initial=0) * np.abs(given).max(initial=0))
    for first in range(0, len(given), STEP_ROWS):
        for start in range(0, len(asked), STEP_QUERIES):
            q, r = slice(start, start + STEP_QUERIES), slice(first, first + STEP_ROWS)
            least, top = np.maximum(low[q], best.worst[q]) - slack, high[q] + slack
            (qm, qd), (rm, rd) = bounds[0]
            middle, spread = qm[q] @ rm[r].T, qd[q] @ rd[r].T
            fits = (middle + spread >= least[:, None]) & (middle - spread <= top[:, None])
            fits &= (labels[q, None] == row_labels[r]) == same_label
            if fits.mean() > FEW:  # one product of whole blocks costs less than picking out so many pairs
                scores = asked[q] @ given[r].T
                query, row = np.nonzero(fits & (scores >= least[:, None]) & (scores <= top[:, None]))
                scores = scores[query, row].astype(np.int64)
            else:
                query, row = np.nonzero(fits)
                for (qm, qd), (rm, rd) in bounds[1:]:
                    middle = np.einsum("ij,ij->i", qm[start + query], rm[first + row])
                    spread = np.einsum("ij,ij->i", qd[start + query], rd[first + row])
                    kept = (middle + spread >= least[query]) & (middle - spread <= top[query])
                    query, row = query[kept], row[kept]
                scores = np.einsum("ij,ij->i", asked[start + query], given[first + row]).astype(np.int64)
            query, row = start + query, first + row
            kept = (scores >= low[query]) & (scores <= high[query]) & (ids[row] != anchors[query])
            best.add(query[kept], ids[row[kept]], scores[kept])
    return pa.table({
        "anchor_id": anchors[best.query], "positive_id": queries["positive_id"].take(pa.array(best.query)),
        "found_id": best.ids, "score": best.scores,
    })


def _nearest(queries: DataFrame, rows: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The best `most` rows for each query, with their rank; every query meets every row in exactly one cell.

    Rows are dealt to as many cells as their number asks for, and so are queries, so
    a cell has a bounded size. A cell passes on only the best it has for each query.
    """
    n_queries, n_rows = queries.count(), rows.count()
    across, down = 1 + n_queries // CELL_QUERIES, 1 + n_rows // CELL_ROWS
    # Few cells would leave cores idle; splitting the rows further only adds short lists to merge.
    down = max(down, min(queries.sparkSession.sparkContext.defaultParallelism, 1 + n_rows // STEP_ROWS))
    dealt = F.monotonically_increasing_id
    copied = queries.withColumn("column", dealt() % across).withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))
    spread = rows.withColumn("row", (dealt() % down).cast("int")).withColumn("column", F.explode(F.sequence(F.lit(0), F.lit(across - 1)).cast("array<long>")))
    found = copied.groupBy("column", "row").cogroup(spread.groupBy("column", "row")).applyInArrow(
        lambda left, right: _compare(left, right, same_label, most), _FOUND
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    share: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its nearest examples of the same label, the nearest ones of other labels.

    `vectors` has vec_id, label and embedding; `is_anchor` picks the anchors among
    them. Components are rounded down to whole multiples of 1/`scale`, and a score is
    the inner product of those whole numbers, so it is exact. An anchor's positives
    are its `positives` best rows of the same label. A negative must score between
    the given shares, in percent, of the positive: nearer ones are likely to be
    mislabelled, farther ones teach little.

    Rows without a label, without a vector or with a missing or infinite component
    take no part. Shorter vectors count as filled up with zeros; an empty one is all
    zeros. Rows that share an id are compared each, but not with an anchor of that id.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Other columns are ignored.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.withColumn("anchor", is_anchor).where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable)
    rows = materialize(rows.select("vec_id", F.col("label").cast("int").alias("label"), whole.alias("vector"), "anchor"), "vectors")
    anchors = rows.where("anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    given = rows.select("vec_id", "label", "vector")
    ends = {"low": F.lit(-(1 << 62)), "high": F.lit(1 << 62)}
    queries = anchors.withColumns({"positive_id": F.lit(None).cast("long"), **ends})
    chosen = _nearest(queries, given, True, positives).select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    chosen = materialize(chosen, "positives")

    low, high = share
    ranges = chosen.withColumns({
        "low": F.expr(f"({low} * positive_score) div 100 + if(({low} * positive_score) % 100 > 0, 1, 0)"),
        "high": F.expr(f"({high} * positive_score) div 100 - if(({high} * positive_score) % 100 < 0, 1, 0)"),
    })
    pairs = materialize(anchors.join(ranges, "anchor_id").where("low <= high").drop("positive_score"), "pairs")
    found = _nearest(pairs, given, False, negatives)
    return found.join(chosen, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

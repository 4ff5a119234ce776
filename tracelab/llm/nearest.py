"""Exact top-k search by distributed selection of score thresholds.

Every query is scored against every candidate in blocks of bounded size.  No score is sent
anywhere: tasks count scores in a histogram per query, Spark sums the histograms, and the bin
that holds the k-th best score becomes the next pass's range, until a bin is one score wide.  A
last pass keeps what lies above each query's k-th score and the smallest ids among those equal to
it.  Scores are whole numbers, so results do not depend on how rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelab.llm.storage import stored

BINS = 1 << 10
QUERIES_PER_BLOCK = 4096
CANDIDATES_PER_BLOCK = 8192
SCORES_AT_ONCE = 1 << 21

# Doubles hold whole numbers exactly up to here; larger scores are worked out as integers.
_EXACT = float(1 << 53)
_LARGEST = (1 << 62) - 1


def quantised(df: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``key`` as ``id`` and every component times ``scale`` as ``v``, with a number ``at`` for each
    row.  Searches round the components down to whole numbers.  Rows whose vector is null or holds
    a null, a NaN or an infinity are left out."""
    x = F.transform(vector, lambda c: c.cast("double") * scale)
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return (df.where(F.col(vector).isNotNull() & whole)
            .select(F.col(key).alias("id"), x.alias("v"), F.monotonically_increasing_id().alias("at")))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, the shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.repeat(np.arange(len(sizes)), sizes),
        np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.floor(
            vectors.flatten().to_numpy())
    return out


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products as integers; those of more than 62 bits count as the largest of 62 bits."""
    with np.errstate(over="ignore", invalid="ignore"):
        scores = queries @ candidates.T
        reach = np.abs(queries).sum(axis=1)[:, None] * np.abs(candidates).max(axis=1, initial=0)
    if not reach.size or reach.max() < _EXACT:
        return scores.astype(np.int64)
    out = np.where(reach < _EXACT, scores, 0).astype(np.int64)
    for i, j in zip(*np.nonzero(~(reach < _EXACT))):
        exact = sum(int(a) * int(b) for a, b in zip(queries[i], candidates[j]))
        out[i, j] = max(-_LARGEST, min(_LARGEST, exact))
    return out


def _scores(queries: pa.Table, candidates: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Some queries at a time: which, their scores, and where a candidate is the query itself."""
    if not (len(queries) and len(candidates)):
        return
    both = [t["v"].combine_chunks() for t in (queries, candidates)]
    width = max(int(np.diff(v.offsets.to_numpy()).max(initial=0)) for v in both)
    q, c = (_matrix(t["v"], width) for t in (queries, candidates))
    own, rows = queries["at"].to_numpy(), candidates["at"].to_numpy()
    step = max(1, SCORES_AT_ONCE // max(len(c), 1))
    for lo in range(0, len(q), step):
        part = slice(lo, lo + step)
        yield part, _products(q[part], c), own[part, None] == rows


def _histograms(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Scores of each query per bin of its range, from the top down to where ``k`` are reached.

    Lower bins cannot hold the k-th score of all candidates, so they are not sent.
    """
    low, shift, bins_, k = (queries[c].to_numpy() for c in ("low", "shift", "bins", "k"))
    at, bins, counts = ([np.zeros(0, np.int64)] for _ in range(3))
    for part, scores, own in _scores(queries, candidates):
        n = len(scores)
        bin_ = (scores - low[part, None]) >> shift[part, None]
        bin_[own | (bin_ < 0) | (bin_ >= bins_[part, None])] = BINS
        bin_ += np.arange(n)[:, None] * (BINS + 1)
        count = np.bincount(bin_.ravel(), minlength=n * (BINS + 1)).reshape(n, -1)[:, :BINS]
        above = np.cumsum(count[:, ::-1], axis=1)[:, ::-1] - count
        row, found = np.nonzero((count > 0) & (above < k[part, None]))
        at.append(queries["at"].to_numpy()[part][row])
        bins.append(found)
        counts.append(count[row, found])
    return pa.table({"at": np.concatenate(at), "bin": np.concatenate(bins).astype(np.int32),
                     "n": np.concatenate(counts).astype(np.int64)})


def _winners(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Candidates above each query's k-th score, and of those equal to it the ``k`` smallest ids."""
    low, k = queries["low"].to_numpy(), queries["k"].to_numpy()
    order = np.argsort(candidates["id"].to_numpy(), kind="stable")
    candidates = candidates.take(order)
    at, ids, found = ([np.zeros(0, np.int64)] for _ in range(3))
    for part, scores, own in _scores(queries, candidates):
        equal = (scores == low[part, None]) & ~own
        keep = (scores > low[part, None]) & ~own
        keep |= equal & (np.cumsum(equal, axis=1) <= k[part, None])
        row, column = np.nonzero(keep)
        at.append(queries["at"].to_numpy()[part][row])
        ids.append(candidates["id"].to_numpy()[column])
        found.append(scores[row, column])
    return pa.table({"at": np.concatenate(at), "vec_id": np.concatenate(ids), "score": np.concatenate(found)})


def _blocks(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def top_scores(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, ties to smaller ids.

    Both tables come from :func:`quantised` (``id``, ``v``, ``at``), stored so that ``at`` stays.
    A candidate with the query's ``at`` is the query itself and left out.  A query with fewer
    candidates gets them all.  Vectors of unequal length are compared as if zeros followed the
    shorter one.  Rows with equal ids are separate queries and candidates.  Returns ``query_id,
    rank, vec_id, score``; without queries or candidates there are no rows.
    """
    size = F.aggregate("v", F.lit(0.0), lambda s, x: s + (F.abs(x) + 1) * (F.abs(x) + 1))
    longest = candidates.agg(F.sqrt(F.max(size)).alias("size"), F.count("*").alias("n")).first()
    n_queries = queries.count()
    if not (longest["n"] and n_queries):
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    across, down = _blocks(longest["n"], CANDIDATES_PER_BLOCK), _blocks(n_queries, QUERIES_PER_BLOCK)
    longest_query = queries.agg(F.sqrt(F.max(size))).first()[0]
    # No score lies beyond the product of the two longest vectors.
    bits = min(63, int(min(longest["size"] * longest_query, 2.0 ** 63)).bit_length() + 1)

    def dealt(df: DataFrame, own: str, of: int, other: str, others: int) -> DataFrame:
        """Each row in one block of its own table, once for every block of the other."""
        return df.select("*", F.pmod(F.xxhash64("at"), F.lit(of)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    pairs = dealt(candidates, "c", across, "q", down).groupBy("q", "c")

    def against_all(state: DataFrame, job, schema: str) -> DataFrame:
        return dealt(state, "q", down, "c", across).groupBy("q", "c").cogroup(pairs).applyInArrow(job, schema)

    shift = max(0, bits - BINS.bit_length() + 1)
    low = -(1 << (bits - 1))
    state = queries.select("*", F.lit(low).cast("long").alias("low"), F.lit(shift).alias("shift"),
                           F.lit(BINS).alias("bins"), F.lit(k).cast("long").alias("k"))
    while True:
        bins = against_all(state, _histograms, "at long, bin int, n long").groupBy("at", "bin").agg(
            F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("at").orderBy(F.desc("bin"))) - F.col("n")
        ranked = bins.select("at", "bin", above.alias("above"))
        # The lowest bin with fewer than k scores above it holds the k-th one, or the last there is.
        found = (state.select("at", "k").join(ranked, "at").where("above < k")
                 .groupBy("at").agg(F.min_by("bin", "bin").alias("bin"), F.max("above").alias("above")))
        next_shift = max(0, shift - BINS.bit_length() + 1)
        state = stored(state.join(found, "at").select(
            "id", "v", "at", (F.col("low") + F.shiftleft(F.col("bin").cast("long"), shift)).alias("low"),
            F.lit(next_shift).alias("shift"), F.lit(1 << (shift - next_shift)).alias("bins"),
            (F.col("k") - F.col("above")).alias("k")), "score_ranges")
        if shift == 0:
            break
        shift = next_shift
    kept = against_all(state, _winners, "at long, vec_id long, score long")
    order = Window.partitionBy("at").orderBy(F.desc("score"), "vec_id")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(queries.select("at", F.col("id").alias("query_id")), "at").select(
        "query_id", "rank", "vec_id", "score")

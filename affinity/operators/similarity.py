"""Exact similarity search by tiles: top-k neighbours and all-pairs scores.

Exact nearest-neighbour search is quadratic, so the work is cut into tiles that bound memory and spread
evenly over the cluster:

1. Vectors are hashed into ``B`` blocks. For a self-join every row is replicated to the ``B`` tiles
   ``(min(b, j), max(b, j))`` it takes part in, so each unordered block pair is one group; for a query
   side against a candidate side, query rows go to every candidate block and vice versa.
2. ``groupBy(tile).applyInArrow`` turns each tile into two dense matrices and scores them with matrix
   products. Each pair of items is scored in exactly one tile, and both directions read the same
   number, so a score is always symmetric.
3. Inside the tile every query row keeps its ``k`` best candidates by (score descending, id ascending).
   Products in single precision only rule out pairs that can't enter a list; the others are scored in double
   precision, so the exact answer survives. For the dot product, candidates too short to reach a row's list
   in any direction are passed over.
4. The per-tile candidates (at most ``B * k`` per row) are merged with ``row_number() <= k``, which
   Spark runs as a partial and final ``WindowGroupLimit``.

A large self-join first ranks each row among a few thousand rows that point the same way. The ``k``-th score found there is a
lower bound of the row's list, so that every tile passes over what lies below it and returns little more than what ends up in
the lists, however many tiles there are.

No side is broadcast. The block count is the fewest that gives every core a tile within a memory
bound per block, so each vector is copied about ``sqrt(2 * cores)`` times whatever the catalog size;
inside a tile the products are computed in fixed-size chunks with a running top-k per row, so a
task's memory does not grow with its blocks. The input shuffled is ``N * B`` vectors and the
candidates ``N * B * k`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.functions.vectors import as_double_array, is_zero_vector
from affinity.session import written

# Largest block of a top-k tile (bytes of its vectors as doubles; a tile holds two blocks). Its products are computed
# in chunks, so this bounds the tile's input, not a score matrix. With copies and lists a worker takes some 15 times as much.
# All-pairs tiles emit every score and use small blocks.
TOPK_BLOCK_BYTES = 40 << 20
# With known lower bounds a tile keeps hardly any lists, and its vectors are read batch by batch, so its blocks can be larger.
BOUNDED_BLOCK_BYTES = 128 << 20
# Rows from which on a self-join looks for lower bounds first, the directions that it sorts rows by, and how many are ranked at once.
BOUNDED_ROWS = 1 << 15
DIRECTIONS = 256
NEAR_ROWS = 2048
# Entries of the lists that a cross tile returns at most.
TILE_ENTRIES = 1 << 22
PAIRS_BLOCK_ROWS = 1024
MIN_BLOCK_ROWS = 128
# Chunk of a product computed at once: query rows x candidate rows (1024 x 1024 floats = 4 MiB, which caches hold).
CHUNK_ROWS = 1024
CHUNK_COLS = 1024


def prepare_vectors(vectors: DataFrame, id_col: str = "id", vector_col: str = "vector",
                    drop_zero: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(id, vector array<double>)`` rows that can be scored: no null vectors and, for cosine, no zeros."""
    v = vectors.select(F.col(id_col).alias("id"), as_double_array(vector_col).alias("vector"), *keep)
    v = v.filter(F.col("vector").isNotNull() & F.col("id").isNotNull())
    if drop_zero:
        v = v.filter(~is_zero_vector("vector"))
    return v


def measured(vectors: DataFrame) -> tuple[int, int]:
    """Number of rows and the length of the longest vector, of a table that is cheap to read."""
    row = vectors.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("dims")).first()
    return row["n"], row["dims"]


def rows_per_block(dims: int, block_bytes: int = TOPK_BLOCK_BYTES) -> int:
    return max(MIN_BLOCK_ROWS, block_bytes // (8 * max(dims, 1)))


def _make_unit_rows():
    """Build the function that gives the vectors of a batch length 1. It ships to Python workers by value."""

    def unit_rows(batch):
        import numpy as np
        import pyarrow.compute as pc

        lengths = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
        if (lengths != lengths[0]).any():
            raise ValueError("vectors of different lengths cannot be compared")
        x = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(lengths), -1)
        n = np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]
        # What isn't finite becomes zero.
        out = np.zeros(x.shape, dtype=np.float32)
        np.divide(x, n, out=out, where=np.isfinite(n) & (n > 0), casting="same_kind")
        return out

    return unit_rows


def with_lower_bounds(v: DataFrame, k: int, n: int, dims: int, near_rows: int = NEAR_ROWS) -> DataFrame:
    """Add ``_floor``: each row's ``k``-th highest cosine among rows that point the same way, null if there are too few.

    Rows are sorted by the two of some sampled vectors that are closest to them, and each is scored against up to
    ``near_rows`` rows around it. All rows of its list score at least that much, up to single precision.
    """
    sample = v.sample(fraction=min(1.0, 4 * DIRECTIONS / n), seed=42).limit(DIRECTIONS).select("id", "vector").toArrow()
    if sample.num_rows < 2:
        return v.withColumn("_floor", F.lit(None).cast("float"))
    unit_rows = _make_unit_rows()
    directions = unit_rows(sample.combine_chunks().to_batches()[0])

    def nearest(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            if batch.num_rows:
                s = unit_rows(batch)
                if s.shape[1] != directions.shape[1]:
                    raise ValueError("vectors of different lengths cannot be compared")
                s = s @ directions.T
                first = s.argmax(axis=1)
                s[np.arange(len(s)), first] = -2
                yield pa.record_batch([*batch.columns, pa.array((first * s.shape[1] + s.argmax(axis=1)).astype(np.int32))],
                                      names=["id", "vector", "_near"])

    def bounds(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            if batch.num_rows == 0:
                continue
            u = unit_rows(batch)
            usable = u.any(axis=1)
            floor = np.full(len(u), np.nan, dtype=np.float32)
            for part in np.array_split(np.arange(len(u)), -(-len(u) // near_rows)):
                if len(part) > k:
                    s = u[part] @ u[part].T
                    s[:, ~usable[part]] = -np.inf
                    np.fill_diagonal(s, -np.inf)
                    s.partition(len(part) - k, axis=1)
                    floor[part] = s[:, len(part) - k]
            floor[~(np.isfinite(floor) & usable)] = np.nan
            yield pa.record_batch([batch.column("id"), batch.column("vector"), pa.array(floor, from_pandas=True)],
                                  names=["id", "vector", "_floor"])

    schema = f"id {_id_type(v)}, vector array<double>"
    parts = max(v.sparkSession.sparkContext.defaultParallelism, 8 * n * dims // (64 << 20))
    near = v.select("id", "vector").mapInArrow(nearest, f"{schema}, _near int")
    near = near.repartitionByRange(parts, "_near", "id").sortWithinPartitions("_near", "id").select("id", "vector")
    return near.mapInArrow(bounds, f"{schema}, _floor float")


def _self_blocks(n: int, block_rows: int, parallelism: int) -> int:
    """Fewest blocks that respect ``block_rows`` and give about two tiles per core.

    Each vector is copied once per block, so the block count (not the catalog size) sets the shuffle:
    it grows with the square root of the cluster, not with ``N``.
    """
    b = max(1, math.ceil(n / block_rows))
    while b * (b + 1) // 2 < 2 * parallelism and n / (b + 1) >= MIN_BLOCK_ROWS:
        b += 1
    return b


def _cross_blocks(nq: int, nc: int, block_rows: int, parallelism: int, k: int = 1) -> tuple[int, int]:
    """Query and candidate block counts: within ``block_rows``, about two tiles per core, larger side first.

    Lists of ``k`` bound the queries of a tile too, but not its candidates: every further candidate block returns all lists again.
    """
    query_rows = min(block_rows, max(1, TILE_ENTRIES // k))
    bq, bc = max(1, math.ceil(nq / query_rows)), max(1, math.ceil(nc / block_rows))
    while bq * bc < 2 * parallelism:
        grow_q = nq / (bq + 1) >= MIN_BLOCK_ROWS
        grow_c = nc / (bc + 1) >= MIN_BLOCK_ROWS
        if grow_q and (nq / bq >= nc / bc or not grow_c):
            bq += 1
        elif grow_c:
            bc += 1
        else:
            break
    return bq, bc


def _make_top_k_kernel(k: int, decimals: int | None, metric: str, exclude_self: bool = False,
                       chunk_rows: int = CHUNK_ROWS, chunk_cols: int = CHUNK_COLS, streamed: bool = False):
    """Build the function that ranks one tile. It is self-contained so that it ships to Python workers by value.

    Products are computed chunk by chunk in single precision, and only to find the pairs that may still enter a row's
    list: those above the row's ``k``-th score so far, less the largest error that single precision can make. What is left of
    them in the end, little more than ``k`` a row, is scored in double precision. For the dot product the longest candidates
    come first, and a row is done once the next candidate is too short to reach its ``k``-th score in any direction.
    Candidates named in a query row's ``_without`` never enter its list. With ``streamed`` the function takes a self-join's
    tile as record batches instead of a table, and holds its vectors fewer times.
    """

    def rank(sides, both):
        # ``sides`` holds the tile's two tables, or one to be ranked against itself; it is emptied, so that their memory is freed.
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        unit = 0.0 if decimals is None else 10.0 ** -decimals
        piece = 1 << 15

        def side(t):
            # Ids and vectors of a block in id order, and the vectors' lengths. What isn't finite has no score.
            order = pc.sort_indices(t.column("id"))
            ids = t.column("id").take(order).combine_chunks()
            chunks = [c for c in t.column("vector").chunks if len(c)]
            lengths = [pc.list_value_length(c).to_numpy(zero_copy_only=False) for c in chunks]
            dims = int(lengths[0][0])
            if any((x != dims).any() for x in lengths):
                raise ValueError("vectors of different lengths cannot be compared")
            place = np.empty(t.num_rows, dtype=np.int64)
            place[order.to_numpy()] = np.arange(t.num_rows)
            m, at = np.empty((t.num_rows, dims)), 0
            for c in chunks:
                m[place[at:at + len(c)]] = c.flatten().to_numpy(zero_copy_only=False).reshape(len(c), dims)
                at += len(c)
            n = np.sqrt(np.einsum("ij,ij->i", m, m))
            floor = None
            if "_floor" in t.column_names:
                floor = t.column("_floor").take(order).to_numpy().astype(np.float64)
                floor[np.isnan(floor)] = -np.inf
            finite = np.isfinite(n)
            if finite.all():
                return ids, m, n, floor
            return ids.filter(pa.array(finite)), m[finite], n[finite], None if floor is None else floor[finite]

        def single(m, by):
            out = np.zeros(m.shape, dtype=np.float32)
            np.divide(m, by, out=out, where=by != 0, casting="same_kind")
            return out

        def may_be_listed(m, n, spare=0):
            # Of vectors that score alike, only the first few in id order can be in a list. For the cosine these are the
            # vectors of one direction (to 2^-46, far below any difference that double precision would rank by reliably).
            # ``spare`` is how many candidates a query may leave out.
            group = np.empty(len(m), dtype=np.int64)
            by = np.random.default_rng(0).integers(-2**62, 2**62, m.shape[1]) | 1
            for i in range(0, len(m), piece):
                x = m[i:i + piece] + 0.0
                if metric == "cosine":
                    x = np.rint(x / n[i:i + piece, None] * 2.0 ** 46) + 0.0
                x = x.view(np.int64)
                group[i:i + piece] = ((x ^ (x >> 29)) * by).sum(axis=1)
            order = np.argsort(group, kind="stable")
            starts = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0])
            sizes = np.diff(np.r_[starts, len(m)])
            if sizes.max() <= k + 1 + spare:
                return None
            nth = np.empty(len(m), dtype=np.int64)
            nth[order] = np.arange(len(m)) - np.repeat(starts, sizes)
            return nth <= k + spare

        def exact(mq, nq, mc, nc, rows, cols):
            s = np.empty(len(rows))
            for i in range(0, len(rows), piece):
                s[i:i + piece] = np.einsum("ij,ij->i", mq[rows[i:i + piece]], mc[cols[i:i + piece]])
            if metric == "cosine":
                s /= nq[rows] * nc[cols]
            if decimals is not None:
                # Half-up rounding; -0.0 becomes 0.0.
                f = 10.0 ** decimals
                s = np.copysign(np.floor(np.abs(s) * f + 0.5) / f, s) + 0.0
            return s

        def places(rows, n):
            # Of sorted row numbers, each entry's place within its row.
            counts = np.bincount(rows, minlength=n)
            return np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)

        passed = np.zeros(chunk_rows * max(chunk_rows, chunk_cols) + 8, dtype=bool)

        def where(s, least):
            # Positions of a flat product that reach their bound; eight at a time, as few do.
            np.greater_equal(s, least, out=passed[:s.size].reshape(s.shape))
            passed[s.size:s.size + 8] = False
            some = passed[:-(-s.size // 8) * 8]
            words = np.flatnonzero(some.view(np.int64))
            bits = np.flatnonzero(some.reshape(-1, 8)[words])
            return words[bits >> 3] * 8 + (bits & 7)

        class Lists:
            """The candidates of a chunk of query rows, cut to those that may be among the best ``k`` whenever they pile up."""

            def __init__(self, first, q, c, scale, listed, own, floor=None):
                self.first, self.q, self.c, self.scale, self.listed, self.own = first, q, c, scale, listed, own
                self.least = np.full(len(scale), -np.inf, dtype=np.float32)
                self.slack = 2 * error + unit * scale
                self.parts, self.size, self.seeded = [], 0, False
                if floor is not None:
                    self.least = np.nextafter((floor[first:first + len(scale)] * scale - self.slack).astype(np.float32), np.float32(-np.inf))
                    self.seeded = bool(np.isfinite(self.least).all())

            def seed(self, s):
                # A first lower bound: the k-th of the largest scores of some groups of columns.
                self.seeded = True
                groups = min(s.shape[1], max(256, 8 * (k + 1)))
                if groups > k + 1:
                    best = s[:, :s.shape[1] // groups * groups].reshape(len(s), -1, groups).max(axis=1)
                    kth = np.partition(best, groups - k - 1, axis=1)[:, groups - k - 1]
                    self.least = np.maximum(self.least, (kth - 2 * self.slack).astype(np.float32))

            def add(self, s, col, turned=False, active=None):
                if not self.seeded:
                    self.seed(np.ascontiguousarray(s.T) if turned else s)
                least = self.least if active is None else self.least[active]
                rows, cols = np.divmod(where(s, least if turned else least[:, None]), s.shape[1])
                if turned:
                    rows, cols = cols, rows
                score = s[cols, rows] if turned else s[rows, cols]
                rows = rows if active is None else active[rows]
                cols = cols + col if order is None else order[cols + col]
                keep = True if self.listed is None else self.listed[cols]
                if left_out is not None:
                    keep = keep & (score > -np.inf)
                if self.own is not None:
                    keep = keep & (self.own[rows + self.first] != cols)
                if keep is not True:
                    rows, cols, score = rows[keep], cols[keep], score[keep]
                self.parts.append((rows.astype(np.int32), cols.astype(np.int32), score))
                self.size += len(rows)
                if self.size > 4 * (k + 8) * len(self.least):
                    self.cut()

            def cut(self):
                rows, cols, score = (np.concatenate(x) for x in zip(*self.parts))
                # One number to sort by: the row, then the falling score.
                bits = (score + np.float32(0)).view(np.int32).astype(np.int64)
                by = np.argsort((rows.astype(np.int64) << 32) - np.where(bits < 0, -(bits & 0x7FFFFFFF), bits))
                rows, cols, score = rows[by], cols[by], score[by]
                last = places(rows, len(self.least)) == k - 1
                bound = score[last] - self.slack[rows[last]]
                self.least[rows[last]] = np.maximum(self.least[rows[last]], np.nextafter(bound.astype(np.float32), np.float32(-np.inf)))
                keep = score >= self.least[rows]
                rows, cols, score = rows[keep], cols[keep], score[keep]
                if len(rows) > 2 * (k + 8) * len(self.least):
                    # Too many scores are too close to tell apart in single precision.
                    best, _, _ = self.ranked(rows, cols)
                    rows, cols, score = rows[best], cols[best], score[best]
                self.parts, self.size = [(rows, cols, score)], len(rows)

            def ranked(self, rows, cols):
                # The best k of each row in order, with their scores and ranks.
                vals = exact(*self.q, *self.c, rows + self.first, cols)
                by = np.lexsort((cols, -vals, rows))
                place = places(rows[by], len(self.least))
                by = by[place < k]
                return by, vals[by], place[place < k] + 1

            def best(self):
                self.cut()
                rows, cols, _ = self.parts[0]
                self.parts = []
                by, vals, rank = self.ranked(rows, cols)
                return self.first + rows[by].astype(np.int64), cols[by], vals, rank.astype(np.int32)

        def emit(ids_q, ids_c, lists):
            done = [x.best() for x in lists if x.parts]
            if not done:
                return pa.table({"id": ids_q[:0], "neighbor_id": ids_c[:0], "score": pa.array([], pa.float64()), "rank": pa.array([], pa.int32())})
            rows, cols, vals, rank = (np.concatenate(x) for x in zip(*done))
            return pa.table({"id": ids_q.take(pa.array(rows)), "neighbor_id": ids_c.take(pa.array(cols)), "score": vals, "rank": rank})

        same = len(sides) == 1
        no_ids = sides[0].column("id").combine_chunks()[:0]
        if min(t.num_rows for t in sides) == 0:
            return emit(no_ids, no_ids, [])
        a = sides.pop(0)
        without = None
        if "_without" in a.column_names:
            # Each pair that mustn't be listed: the query's id, and the candidate's.
            without = a.select(["id", "_without"]).filter(pc.greater(pc.fill_null(pc.list_value_length(a["_without"]), 0), 0))
        ids_a, ma, na, floor_a = side(a)
        del a
        ids_b, mb, nb, floor_b = (ids_a, ma, na, floor_a) if same else side(sides.pop())
        if ma.shape[1] != mb.shape[1]:
            raise ValueError("vectors of different lengths cannot be compared")
        if len(ma) == 0 or len(mb) == 0:
            return emit(no_ids, no_ids, [])

        spare = 0 if without is None or without.num_rows == 0 else pc.max(pc.list_value_length(without["_without"])).as_py()
        listed_b = may_be_listed(mb, nb, spare)
        listed_a = listed_b if same else may_be_listed(ma, na) if both else None
        if listed_b is not None and not both:
            ids_b, mb, nb, listed_b = ids_b.filter(pa.array(listed_b)), mb[listed_b], nb[listed_b], None
        own = None
        if same:
            own = np.arange(len(ma))
        elif exclude_self:
            own = pc.fill_null(pc.index_in(ids_a, value_set=ids_b), -1).to_numpy(zero_copy_only=False)

        # Queries have length 1 in single precision, candidates at most 1.
        order, reach = None, None
        if metric == "cosine":
            ua = single(ma, na[:, None])
            ub = ua if same else single(mb, nb[:, None])
            scale_a, scale_b = np.ones(len(na)), np.ones(len(nb))
        else:
            longest = float(nb.max()) or 1.0
            order = np.argsort(-nb, kind="stable")
            reach = nb[order] / longest
            ua, ub = single(ma, na[:, None]), single(mb[order], np.full((len(mb), 1), longest))
            scale_a = 1.0 / np.where(na > 0, na * longest, 1.0)
        error = (ma.shape[1] + 8) * 2.0 ** -23

        left_out = None
        if spare:
            # The same pairs as row and column of the products, by row.
            pairs = without.combine_chunks()
            rows = pc.index_in(pairs["id"], value_set=ids_a)
            rows = rows.take(pc.list_parent_indices(pairs["_without"]))
            cols = pc.index_in(pc.list_flatten(pairs["_without"]), value_set=ids_b)
            known = pc.and_(pc.is_valid(rows), pc.is_valid(cols))
            rows, cols = rows.filter(known).to_numpy(), cols.filter(known).to_numpy()
            if order is not None:
                column = np.empty(len(order), dtype=np.int64)
                column[order] = np.arange(len(order))
                cols = column[cols]
            by = np.lexsort((cols, rows))
            left_out = rows[by], cols[by]

        width = chunk_rows if same else chunk_cols
        products = np.empty(chunk_rows * width, dtype=np.float32)
        there = {}
        if both:
            there = {j: Lists(j, (mb, nb), (ma, na), scale_b[j:j + width], listed_a, own, floor_b) for j in range(0, len(mb), width)}
        parts = []
        for i in range(0, len(ma), chunk_rows):
            here = there[i] if same else Lists(i, (ma, na), (mb, nb), scale_a[i:i + chunk_rows], listed_b, own, floor_a)
            if left_out is not None:
                lo, hi = np.searchsorted(left_out[0], [i, i + chunk_rows])
                by = np.argsort(left_out[1][lo:hi], kind="stable")
                out_rows, out_cols = left_out[0][lo:hi][by] - i, left_out[1][lo:hi][by]
            for j in range(i if same else 0, len(mb), width):
                rows, active = ua[i:i + chunk_rows], None
                if reach is not None and (j or here.seeded):
                    active = np.flatnonzero(here.least <= reach[j] + error)
                    if len(active) == 0:
                        break
                    rows = rows[active]
                cols = ub[j:j + width]
                s = np.matmul(rows, cols.T, out=products[:len(rows) * len(cols)].reshape(len(rows), len(cols)))
                if left_out is not None:
                    lo, hi = np.searchsorted(out_cols, [j, j + width])
                    place = out_rows[lo:hi]
                    if active is not None:
                        at = np.full(len(here.least), -1)
                        at[active] = np.arange(len(active))
                        place = at[place]
                    s[place[place >= 0], out_cols[lo:hi][place >= 0] - j] = -np.inf
                here.add(s, j, active=active)
                if both and not (same and i == j):
                    there[j].add(s, i, turned=True)
            parts.append(emit(ids_a, ids_b, [here]))
        if both and not same:
            parts.append(emit(ids_b, ids_a, there.values()))
        return pa.concat_tables(parts)

    def kernel(table):
        import pyarrow.compute as pc

        if "_side" in table.column_names:
            return rank([table.filter(pc.equal(table["_side"], side)) for side in (0, 1)], False)
        blocks = dict.fromkeys((table["_lo"][0].as_py(), table["_hi"][0].as_py()))
        return rank([table.filter(pc.equal(table["_blk"], block)) for block in blocks], True)

    def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow as pa
        import pyarrow.compute as pc

        blocks = {}
        for batch in batches:
            blocks = blocks or {batch["_lo"][0].as_py(): [], batch["_hi"][0].as_py(): []}
            columns = [c for c in ("id", "vector", "_floor") if c in batch.schema.names]
            for block, parts in blocks.items():
                parts.append(batch.select(columns).filter(pc.equal(batch["_blk"], block)))
        del batch
        sides = [pa.Table.from_batches(parts) for parts in blocks.values()]
        blocks.clear()
        del parts
        yield from rank(sides, True).to_batches()

    return in_batches if streamed else kernel


def _make_pairs_kernel(mode: str, decimals: int | None, metric: str):
    """Build the function that scores every pair of a tile, ``pairs_unordered`` or ``pairs_ordered``."""

    def kernel(table):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        def matrix(t):
            n = t.num_rows
            if n == 0:
                return np.zeros((0, 0))
            col = t.column("vector").combine_chunks()
            lengths = pc.list_value_length(col).to_numpy(zero_copy_only=False)
            if (lengths != lengths[0]).any():
                raise ValueError("vectors of different lengths cannot be compared")
            values = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
            return values.reshape(n, int(lengths[0]))

        def finish(s, na, nb):
            # Cosine from raw products, then half-up rounding; -0.0 becomes 0.0.
            if metric == "cosine":
                s = s / np.outer(na, nb)
            if decimals is not None:
                f = 10.0 ** decimals
                s = np.copysign(np.floor(np.abs(s) * f + 0.5) / f, s) + 0.0
            return s

        def emit(ids_q, ids_c, rows, cols, vals):
            return pa.table({
                "id": ids_q.take(pa.array(rows, pa.int64())),
                "neighbor_id": ids_c.take(pa.array(cols, pa.int64())),
                "score": pa.array(vals, pa.float64()),
            })

        lo = table.column("_lo")[0].as_py()
        hi = table.column("_hi")[0].as_py()
        blk = table.column("_blk")
        a = table.filter(pc.equal(blk, lo)).sort_by("id")
        same = lo == hi
        b = a if same else table.filter(pc.equal(blk, hi)).sort_by("id")
        ids_a = a.column("id").combine_chunks()
        ids_b = b.column("id").combine_chunks()
        if a.num_rows == 0 or b.num_rows == 0:
            return emit(ids_a, ids_b, [], [], [])
        ma, mb = matrix(a), (None if same else matrix(b))
        mb = ma if same else mb
        na, nb = np.linalg.norm(ma, axis=1), np.linalg.norm(mb, axis=1)

        raw = ma @ mb.T
        if same:
            raw = (raw + raw.T) * 0.5
        s = finish(raw, na, nb)
        if mode == "pairs_unordered":
            if same:
                r, c = np.triu_indices(a.num_rows, 1)
                return emit(ids_a, ids_b, r, c, s[r, c])
            # Orient every cross-block pair so that the smaller id comes first.
            both = pa.concat_arrays([ids_a, ids_b])
            rank = np.empty(len(both), dtype=np.int64)
            rank[pc.sort_indices(both).to_numpy()] = np.arange(len(both))
            ra, rb = rank[: len(ids_a)], rank[len(ids_a):]
            r, c = np.indices(s.shape).reshape(2, -1)
            first_a = ra[r] < rb[c]
            ids_lo = pa.concat_arrays([ids_a.take(pa.array(r[first_a])), ids_b.take(pa.array(c[~first_a]))])
            ids_hi = pa.concat_arrays([ids_b.take(pa.array(c[first_a])), ids_a.take(pa.array(r[~first_a]))])
            vals = np.concatenate([s[r[first_a], c[first_a]], s[r[~first_a], c[~first_a]]])
            return pa.table({"id": ids_lo, "neighbor_id": ids_hi, "score": pa.array(vals, pa.float64())})

        # pairs_ordered: every ordered pair of distinct rows, both directions.
        r, c = np.indices(s.shape).reshape(2, -1)
        if same:
            keep = r != c
            return emit(ids_a, ids_b, r[keep], c[keep], s[r[keep], c[keep]])
        return pa.concat_tables([emit(ids_a, ids_b, r, c, s[r, c]), emit(ids_b, ids_a, c, r, s[r, c])])

    return kernel


def _id_type(df: DataFrame) -> str:
    return df.schema["id"].dataType.simpleString()


def _self_tiles(v: DataFrame, n_blocks: int) -> DataFrame:
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
    tiles = (
        v.withColumn("_blk", block)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .withColumn("_lo", F.least("_blk", "_other"))
        .withColumn("_hi", F.greatest("_blk", "_other"))
        # Tiles are numbered without gaps, so that each goes to a partition of its own.
        .withColumn("_tile", F.expr(f"int(_lo * {n_blocks} - _lo * (_lo - 1) div 2 + _hi - _lo)"))
        .drop("_other")
    )
    return tiles.repartitionById(n_blocks * (n_blocks + 1) // 2, "_tile")


def _run_self(v: DataFrame, mode: str, k: int | None, decimals: int | None, metric: str,
              block_rows: int | None, n_blocks: int | None, chunks: tuple[int, int] = (CHUNK_ROWS, CHUNK_COLS),
              stored: bool = False) -> tuple[DataFrame, int]:
    spark = v.sparkSession
    if n_blocks is None:
        # Sizing the tiles needs the row count; unless the vectors are stored, keep them so that both share one pass.
        v = v if stored else written(v, "vectors")
        n, dims = measured(v)
        block_bytes = TOPK_BLOCK_BYTES
        if mode.endswith("topk") and n >= BOUNDED_ROWS:
            v, block_bytes = written(with_lower_bounds(v, k, n, dims), "bounded-vectors"), BOUNDED_BLOCK_BYTES
        n_blocks = _self_blocks(n, block_rows or rows_per_block(dims, block_bytes), spark.sparkContext.defaultParallelism)
    id_type = _id_type(v)
    schema = f"id {id_type}, neighbor_id {id_type}, score double"
    if mode.endswith("topk"):
        schema += ", rank int"
        kernel = _make_top_k_kernel(k, decimals, metric, chunk_rows=chunks[0], chunk_cols=chunks[1], streamed=True)
    else:
        kernel = _make_pairs_kernel(mode, decimals, metric)
    out = _self_tiles(v, n_blocks).groupBy("_tile").applyInArrow(kernel, schema)
    return out, n_blocks


def _merge_top_k(candidates: DataFrame, k: int, query: str = "id", candidate: str = "neighbor_id") -> DataFrame:
    w = Window.partitionBy(query).orderBy(F.col("score").desc(), F.col(candidate).asc())
    return candidates.drop("rank").withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_k_similar(vectors: DataFrame, k: int = 20, decimals: int | None = 4, id_col: str = "id",
                  vector_col: str = "vector", block_rows: int | None = None, n_blocks: int | None = None,
                  chunks: tuple[int, int] = (CHUNK_ROWS, CHUNK_COLS), stored: bool = False) -> DataFrame:
    """Each item's ``k`` most similar other items by cosine: ``(id, neighbor_id, score, rank)``.

    Scores are rounded half up to ``decimals`` places *before* ranking (``None`` ranks on the raw
    cosine), ties go to the smaller neighbour id, zero vectors have no list and are never a neighbour,
    and negative scores are kept, so every item gets ``min(k, N - 1)`` rows. Say with ``stored`` that ``vectors`` come
    straight from a table; computed ones are written down once before they are counted and compared.
    """
    v = prepare_vectors(vectors, id_col, vector_col, drop_zero=True)
    cand, blocks = _run_self(v, "self_topk", k, decimals, "cosine", block_rows, n_blocks, chunks, stored)
    ranked = cand if blocks == 1 else _merge_top_k(cand, k)
    return ranked.select("id", "neighbor_id", "score", F.col("rank").cast("int").alias("rank"))


def similarity_pairs(vectors: DataFrame, decimals: int | None = 4, id_col: str = "id",
                     vector_col: str = "vector", block_rows: int = PAIRS_BLOCK_ROWS,
                     n_blocks: int | None = None) -> DataFrame:
    """Every unordered pair of distinct items once, ``(id_a, id_b, score)`` with ``id_a < id_b``."""
    v = prepare_vectors(vectors, id_col, vector_col, drop_zero=True)
    out, _ = _run_self(v, "pairs_unordered", None, decimals, "cosine", block_rows, n_blocks)
    return out.select(F.col("id").alias("id_a"), F.col("neighbor_id").alias("id_b"), "score")


def symmetric_pair_scores(vectors: DataFrame, decimals: int | None = 4, id_col: str = "id",
                          vector_col: str = "vector", block_rows: int = PAIRS_BLOCK_ROWS,
                          n_blocks: int | None = None) -> DataFrame:
    """Every ordered pair of distinct items, both directions with the same score: ``(id, neighbor_id, score)``."""
    v = prepare_vectors(vectors, id_col, vector_col, drop_zero=True)
    out, _ = _run_self(v, "pairs_ordered", None, decimals, "cosine", block_rows, n_blocks)
    return out


def top_k_cross(queries: DataFrame, candidates: DataFrame, k: int = 10, metric: str = "dot",
                decimals: int | None = None, id_col: str = "id", vector_col: str = "features",
                block_rows: int | None = None, exclude_self: bool = False,
                chunks: tuple[int, int] = (CHUNK_ROWS, CHUNK_COLS), without_col: str | None = None) -> DataFrame:
    """For every query row, the ``k`` best candidate rows by ``metric``: ``(id, neighbor_id, score, rank)``.

    Used to rank items for users (and users for items) with a factor model: the score is the dot
    product, ties go to the smaller candidate id, and nothing is filtered or clipped. With
    ``exclude_self`` a candidate with the query's own id is skipped (queries drawn from the candidates).
    ``without_col`` names a column of ``queries`` with an array of candidate ids that the row's list leaves out.
    """
    q = prepare_vectors(queries, id_col, vector_col, drop_zero=metric == "cosine",
                        keep=() if without_col is None else (F.col(without_col).alias("_without"),))
    c = prepare_vectors(candidates, id_col, vector_col, drop_zero=metric == "cosine")
    c = c.withColumn("id", F.col("id").cast(q.schema["id"].dataType))
    if without_col is not None:
        q = q.withColumn("_without", F.col("_without").cast(T.ArrayType(q.schema["id"].dataType)))
    spark = q.sparkSession
    q, c = written(q, "queries"), written(c, "candidates")
    (nq, dims), (nc, _) = measured(q), measured(c)
    bq, bc = _cross_blocks(nq, nc, block_rows or rows_per_block(dims), spark.sparkContext.defaultParallelism, k)
    qt = (q.withColumn("_side", F.lit(0)).withColumn("_qb", F.pmod(F.xxhash64("id"), F.lit(bq)))
          .withColumn("_cb", F.explode(F.sequence(F.lit(0), F.lit(bc - 1)))))
    ct = (c.withColumn("_side", F.lit(1)).withColumn("_cb", F.pmod(F.xxhash64("id"), F.lit(bc)))
          .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(bq - 1)))))
    tiles = qt.unionByName(ct, allowMissingColumns=True).withColumn("_tile", (F.col("_qb") * bc + F.col("_cb")).cast("int"))
    cand = score_tiles(tiles.repartitionById(bq * bc, "_tile"), k, metric, decimals, exclude_self, chunks)
    ranked = cand if bc == 1 else _merge_top_k(cand, k)
    return ranked.select("id", "neighbor_id", "score", F.col("rank").cast("int").alias("rank"))


def score_tiles(tiles: DataFrame, k: int, metric: str = "dot", decimals: int | None = None,
                exclude_self: bool = False, chunks: tuple[int, int] = (CHUNK_ROWS, CHUNK_COLS)) -> DataFrame:
    """Per-tile top-k for ``(_tile, _side, id, vector)`` rows: side 0 queries, side 1 candidates.

    A column ``_without`` holds the candidate ids that a query's list leaves out.

    The caller deals the tiles to partitions.

    Returns ``(id, neighbor_id, score, rank)`` candidates, ``k`` per query and tile.
    """
    id_type = _id_type(tiles)
    schema = f"id {id_type}, neighbor_id {id_type}, score double, rank int"
    kernel = _make_top_k_kernel(k, decimals, metric, exclude_self, chunks[0], chunks[1])
    columns = [c for c in ("_tile", "_side", "id", "vector", "_without") if c in tiles.columns]
    return tiles.select(*columns).groupBy("_tile").applyInArrow(kernel, schema)


def neighbor_lists(ranked: DataFrame, id_col: str = "id", neighbor_col: str = "neighbor_id",
                   score_col: str = "score", rank_col: str = "rank") -> DataFrame:
    """Collect ranked neighbours into one ordered ``array<struct<neighbor_id, score>>`` per item.

    Lists are bounded by ``k``, so the per-item collect is small whatever the catalog size.
    """
    entry = F.struct(F.col(rank_col).alias("rank"), F.col(neighbor_col).alias("neighbor_id"),
                     F.col(score_col).alias("score"))
    grouped = ranked.groupBy(id_col).agg(F.array_sort(F.collect_list(entry)).alias("_n"))
    return grouped.select(
        id_col,
        F.transform("_n", lambda x: F.struct(x["neighbor_id"].alias("neighbor_id"), x["score"].alias("score")))
        .alias("neighbors"),
    )

